WITH batch AS (FROM text_winners WHERE batch = 'pending'),
facts AS (
  SELECT object_type, 'fetched' AS fact, NULL AS version FROM batches WHERE batch = 'pending'
  UNION ALL SELECT object_type, 'kept', modified_at FROM batch
  UNION ALL SELECT object_type, 'inserted', NULL FROM batch ANTI JOIN stored USING (object_type, id)
  UNION ALL
  SELECT object_type, 'missing', modified_at
  FROM text_winners SEMI JOIN missing USING (object_type, id) WHERE batch = 'listing'
  UNION ALL SELECT object_type, 'recovered', NULL FROM recovered
  UNION ALL SELECT object_type, 'deleted', NULL FROM vanished
  UNION ALL
  SELECT object_type, 'collapsed', NULL FROM stored QUALIFY row_number() OVER (PARTITION BY object_type, id) > 1
)
SELECT object_type,
       count(*) FILTER (fact = 'fetched') AS fetched,
       count(*) FILTER (fact = 'fetched') - count(*) FILTER (fact = 'kept') AS duplicates_dropped,
       count(*) FILTER (fact = 'inserted') AS inserted,
       count(*) FILTER (fact = 'missing') AS missing,
       count(*) FILTER (fact = 'recovered') AS recovered,
       count(*) FILTER (fact = 'deleted') AS deleted,
       count(*) FILTER (fact = 'collapsed') AS rows_collapsed,
       count(*) FILTER (fact IN ('kept', 'missing')) AS records_synced,
       max(version) AS new_watermark
FROM kinds LEFT JOIN facts USING (object_type)
GROUP BY object_type
