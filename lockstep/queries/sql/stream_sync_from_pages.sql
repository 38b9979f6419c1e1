SELECT id, name, domain, industry, city, country, created_at, modified_at,
       received_at AS synced_at, false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM time_winners WHERE batch = 'pages' AND object_type = 'companies'
