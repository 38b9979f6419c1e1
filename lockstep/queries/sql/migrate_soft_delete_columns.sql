SELECT *, false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at FROM legacy_contacts
