SELECT *, false AS inserted FROM companies
UNION ALL
SELECT id, name, domain, industry, city, country, created_at, modified_at, TIMESTAMP '2025-07-01', false, NULL, true
FROM text_winners ANTI JOIN companies USING (id)
WHERE batch = 'pending' AND object_type = 'companies'
