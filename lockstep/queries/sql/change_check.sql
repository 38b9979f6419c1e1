WITH changed AS (
  SELECT object_type, if(since IS NULL, 1, count(DISTINCT id) FILTER (modified_at >= since)) AS n
  FROM watermarks LEFT JOIN feed USING (object_type)
  GROUP BY object_type, since
)
SELECT max(n) > 0 AS has_changes,
       max(n) FILTER (object_type = 'contacts') AS contacts_changed,
       max(n) FILTER (object_type = 'companies') AS companies_changed,
       TIMESTAMP '2025-07-01' AS checked_at
FROM changed
