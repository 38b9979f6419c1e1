WITH usable AS (FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
first_run AS (
  SELECT date_trunc('millisecond', max(ts)) FROM usable WHERE ts < TIMESTAMP '2024-01-30 12:00:00'
)
SELECT user_id, max(event_type) AS event_type, max(props) AS props, max(ts) AS modified_at,
       if(max(ts) < (FROM first_run), 1, 2) AS synced_run
FROM (FROM usable QUALIFY rank() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id) = 1)
GROUP BY user_id
