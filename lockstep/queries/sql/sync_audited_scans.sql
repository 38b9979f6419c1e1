WITH holes AS (
  SELECT object_type, scan_id, NULL AS after FROM api_pages WHERE endpoint = 'search'
  UNION SELECT object_type, scan_id, page ->> '$.paging.next.after' FROM good_pages WHERE endpoint = 'search'
  EXCEPT SELECT object_type, scan_id, request_after FROM good_pages WHERE endpoint = 'search'
), scans AS (
  SELECT object_type, scan_id, min(page_id) AS began, max(watermark) AS started_from,
         CASE WHEN max(fetched_at) < max(watermark) THEN 'old' WHEN bool_or(has_hole) THEN 'held' ELSE 'applied' END AS status
  FROM api_pages JOIN kinds USING (object_type) LEFT JOIN sync_state USING (object_type)
  LEFT JOIN (SELECT DISTINCT object_type, scan_id, true AS has_hole FROM holes) USING (object_type, scan_id)
  WHERE endpoint = 'search'
  GROUP BY object_type, scan_id
), fetched_records AS (
  SELECT object_type, scan_id, id, modified_at,
         1 = row_number() OVER (PARTITION BY object_type, id ORDER BY version_text DESC, seq) AS wins
  FROM records JOIN scans USING (object_type, scan_id) JOIN watermarks USING (object_type)
  WHERE endpoint = 'search' AND status = 'applied'
    AND version_ms <= TIMESTAMP '2025-07-01' AND (since IS NULL OR version_ms >= since)
), counted AS (
  SELECT s.*, count(r.id) AS fetched, count(*) FILTER (wins) AS records_synced,
         count(*) FILTER (wins AND c.id IS NULL) AS inserted, max(r.modified_at) AS newest,
         min(if(status = 'held', began, NULL)) OVER (PARTITION BY s.object_type) AS first_held
  FROM scans s LEFT JOIN fetched_records r USING (object_type, scan_id) LEFT JOIN collapsed c USING (object_type, id)
  GROUP BY s.object_type, s.scan_id, began, started_from, status
)
SELECT object_type, scan_id, status, fetched, records_synced, inserted,
       greatest(started_from, max(if(began > first_held, NULL, newest)) OVER (PARTITION BY object_type)) AS watermark
FROM counted
