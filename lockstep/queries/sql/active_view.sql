SELECT * FROM contacts WHERE NOT is_deleted
