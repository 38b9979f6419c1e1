SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at,
       TIMESTAMP '2025-07-01' AS synced_at, false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM text_winners WHERE batch = 'listing' AND object_type = 'contacts'
