WITH dated AS (
  FROM collapsed WHERE created_at IS NOT NULL AND (is_deleted IS NOT TRUE OR deleted_at IS NOT NULL)
),
months AS (
  SELECT object_type, CAST(date_trunc('month', time) AS TIMESTAMP) AS month,
         count(*) FILTER (creation) AS n_created, count(*) FILTER (NOT creation) AS n_deleted
  FROM (
    SELECT object_type, created_at AS time, true AS creation FROM dated
    UNION ALL SELECT object_type, deleted_at, false FROM dated WHERE is_deleted
  )
  GROUP BY ALL
)
SELECT *, CAST(sum(n_created - n_deleted) OVER (PARTITION BY object_type ORDER BY month) AS BIGINT) AS active_at_end
FROM months
