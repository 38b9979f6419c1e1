SELECT object_type, time_bucket(INTERVAL 15 MINUTE, modified_at) AS window_start,
       count(*) AS n_records, count(DISTINCT id) AS n_ids
FROM feed WHERE modified_at IS NOT NULL GROUP BY ALL
