WITH people AS (SELECT *, nullif(lower(trim(email, ' ')), '') AS email_key FROM collapsed_contacts)
SELECT gone.id, email_key, gone.deleted_at, later.id AS new_id, later.created_at AS new_created_at
FROM people gone JOIN people later USING (email_key)
WHERE gone.is_deleted AND later.is_deleted IS NOT TRUE AND later.created_at > gone.created_at
QUALIFY row_number() OVER (PARTITION BY gone.id ORDER BY later.created_at, later.id) = 1
