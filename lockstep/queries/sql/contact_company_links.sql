WITH people AS (
  SELECT id, nullif(lower(trim(regexp_extract(email, '@([^@]*)$', 1), ' ')), '') AS email_domain,
         nullif(lower(trim(company, ' ')), '') AS company
  FROM collapsed_contacts WHERE is_deleted IS NOT TRUE
),
firms AS (FROM collapsed_companies WHERE is_deleted IS NOT TRUE),
candidates AS (
  FROM (
    SELECT p.id, 'domain' AS via, f.id AS firm FROM people p JOIN firms f ON email_domain = lower(trim(domain, ' '))
    UNION ALL SELECT p.id, 'name', f.id FROM people p JOIN firms f ON company = lower(trim(name, ' '))
  )
  QUALIFY via = min(via) OVER (PARTITION BY id)
)
SELECT id, email_domain, coalesce(via, 'none') AS matched_by, min(firm) AS company_id, count(firm) AS n_candidates
FROM people LEFT JOIN candidates USING (id)
GROUP BY ALL
