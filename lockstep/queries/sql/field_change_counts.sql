WITH versions AS (
  SELECT *, [name, domain, industry, city, country] AS content
  FROM company_changes WHERE modified_at IS NOT NULL
  QUALIFY seq = min(seq) OVER (PARTITION BY id, modified_at)
),
steps AS (
  SELECT *, [payload[i] FOR i IN range(1, 6) IF content[i] IS DISTINCT FROM earlier[i]] AS fields
  FROM (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY modified_at) AS earlier FROM versions)
  WHERE earlier IS NOT NULL
)
SELECT CAST(modified_at AS DATE) AS day, field, count(*) AS n_changes, count(DISTINCT id) AS n_ids
FROM (SELECT *, unnest(if(len(fields) = 0, ['none'], fields)) AS field FROM steps)
GROUP BY ALL
