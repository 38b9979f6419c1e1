SELECT *, if(is_deleted AND deleted_at < TIMESTAMP '2024-07-01', 'archive', 'current') AS location
FROM contacts
