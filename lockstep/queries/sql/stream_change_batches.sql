WITH RECURSIVE polled AS (SELECT id, time_bucket(INTERVAL 5 MINUTE, received_at) AS poll FROM contact_feed),
running AS (SELECT *, count(*) OVER (ORDER BY poll) AS so_far FROM polled),
starts(batch_no, records_before) AS (
  SELECT CAST(1 AS BIGINT), CAST(0 AS BIGINT)
  UNION ALL
  SELECT batch_no + 1, min(so_far) FROM starts JOIN running ON so_far >= records_before + 200 GROUP BY batch_no
)
SELECT batch_no, min(poll) AS first_poll, max(poll) AS last_poll, count(*) AS n_records,
       count(DISTINCT id) AS n_ids, n_records >= 200 AS released
FROM running ASOF JOIN starts ON so_far > records_before
GROUP BY batch_no
