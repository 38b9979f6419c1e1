SELECT * FROM contacts WHERE is_deleted IS NOT TRUE
