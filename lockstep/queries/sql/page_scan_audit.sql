WITH holes AS (
  SELECT scan_id, NULL AS after FROM api_pages
  UNION SELECT scan_id, page ->> '$.paging.next.after' FROM good_pages
  EXCEPT SELECT scan_id, request_after FROM good_pages
)
SELECT *, missing_pages = 0 AS complete
FROM (
  SELECT scan_id, attempts,
         attempts - (SELECT count(*) FROM good_pages g WHERE g.scan_id = s.scan_id) AS failed_attempts,
         (SELECT count(DISTINCT id) FROM page_records r WHERE r.scan_id = s.scan_id) AS n_ids,
         (SELECT max(CAST(page ->> 'total' AS BIGINT)) FROM good_pages g WHERE g.scan_id = s.scan_id) AS reported_total,
         (SELECT count(*) FROM holes h WHERE h.scan_id = s.scan_id) AS missing_pages
  FROM (SELECT scan_id, count(*) AS attempts FROM api_pages GROUP BY scan_id) s
)
