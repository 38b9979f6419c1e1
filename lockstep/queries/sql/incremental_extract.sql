SELECT seq, id, name, domain, industry, city, country, created_at, modified_at
FROM batches WHERE batch = 'pending' AND object_type = 'companies'
