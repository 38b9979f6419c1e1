SELECT object_type, CAST(arrived_at AS DATE) AS day, count(*) AS n_changes,
       count(*) FILTER (lag > 300) AS n_over_target, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s
FROM (
  SELECT object_type, min(received_at) AS arrived_at, (epoch_us(arrived_at) - epoch_us(modified_at)) / 1e6 AS lag
  FROM feed WHERE modified_at IS NOT NULL GROUP BY object_type, id, modified_at
)
GROUP BY ALL
