SELECT seq, id, modified_at, received_at, deleted_at
FROM contact_changes JOIN (SELECT id, max(deleted_at) AS deleted_at FROM contacts WHERE is_deleted GROUP BY id) USING (id)
WHERE modified_at IS NOT NULL AND (modified_at <= deleted_at) IS NOT TRUE
