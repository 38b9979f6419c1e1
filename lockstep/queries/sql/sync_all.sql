WITH modes AS (
  SELECT object_type, s.* EXCLUDE (object_type), s.object_type IS NULL AS is_new, CASE
    WHEN watermark IS NULL THEN 'initial'
    WHEN source_count = target_count AND coalesce(skipped_runs, 0) < 10 THEN 'incremental'
    ELSE 'reconcile'
  END AS mode
  FROM kinds LEFT JOIN sync_state s USING (object_type)
),
fetched AS (
  SELECT object_type, count(*) AS n_fetched, max(modified_at) AS newest
  FROM text_winners JOIN modes USING (object_type) LEFT JOIN missing m USING (object_type, id)
  WHERE batch = if(mode = 'initial', 'listing', 'pending')
     OR (mode = 'reconcile' AND batch = 'listing' AND m.id IS NOT NULL)
  GROUP BY object_type
),
runs AS (
  SELECT *,
    (SELECT count(*) FROM listed l WHERE l.object_type = m.object_type) AS n_listed,
    if(mode = 'initial',
       (SELECT count(*) FROM synced t
        WHERE batch = 'listing' AND t.object_type = m.object_type AND is_deleted IS NOT TRUE),
       (SELECT count(*) FROM reconciled t
        WHERE t.object_type = m.object_type AND is_deleted IS NOT TRUE)) AS n_active
  FROM modes m LEFT JOIN fetched USING (object_type)
),
saved AS (
  SELECT object_type, mode,
         if(mode = 'incremental' OR n_listed = n_active, 'ok', 'mismatch') AS status,
         coalesce(newest, watermark) AS watermark,
         coalesce(n_fetched, 0) AS records_synced,
         if(mode = 'incremental', source_count, n_listed) AS source_count,
         if(mode = 'incremental', target_count, n_active) AS target_count,
         if(mode = 'incremental', counts_match, n_listed = n_active) AS counts_match,
         CASE WHEN mode = 'incremental' THEN coalesce(skipped_runs, 0) + 1
              WHEN mode = 'reconcile' OR is_new THEN 0 ELSE skipped_runs END AS skipped_runs,
         if(mode = 'reconcile', TIMESTAMP '2025-07-01', last_reconciliation_at) AS last_reconciliation_at,
         TIMESTAMP '2025-07-01' AS updated_at
  FROM runs
),
reached AS (
  FROM saved
  WHERE object_type = 'contacts' OR 'ok' = (SELECT status FROM saved WHERE object_type = 'contacts')
)
FROM reached
UNION ALL BY NAME
SELECT * EXCLUDE (is_new, mode), 'not_run' AS status FROM modes ANTI JOIN reached USING (object_type)
