SELECT f.id, f.domain, company_deleted,
       count(p.id) FILTER (p.is_deleted IS NOT TRUE) AS active_contacts,
       count(p.id) FILTER (p.is_deleted) AS deleted_contacts,
       company_deleted AND active_contacts > 0 AS has_orphans
FROM (
  SELECT id, nullif(lower(trim(domain, ' ')), '') AS domain, is_deleted IS TRUE AS company_deleted
  FROM collapsed_companies
) f
LEFT JOIN collapsed_contacts p ON f.domain = lower(trim(regexp_extract(email, '@([^@]*)$', 1), ' '))
GROUP BY f.id, f.domain, company_deleted
