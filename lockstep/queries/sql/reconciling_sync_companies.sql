SELECT id, name, domain, industry, city, country,
       created_at, modified_at, synced_at, is_deleted, deleted_at
FROM reconciled WHERE object_type = 'companies'
