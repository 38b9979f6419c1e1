SELECT CAST(date_trunc('month', deleted_at) AS TIMESTAMP) AS month, count(*) AS contacts_deleted
FROM contacts WHERE is_deleted GROUP BY ALL
