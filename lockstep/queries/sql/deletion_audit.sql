SELECT id, email, firstname, lastname, deleted_at, rank() OVER (ORDER BY deleted_at DESC NULLS FIRST) AS place
FROM contacts WHERE is_deleted
