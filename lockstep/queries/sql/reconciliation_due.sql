SELECT object_type, reason <> 'counts_match' AS due, reason,
       CASE WHEN reason = 'no_state' THEN 0 WHEN watermark IS NULL THEN skipped_runs
            WHEN due THEN 0 ELSE coalesce(skipped_runs, 0) + 1 END AS next_skipped_runs,
       if(watermark IS NOT NULL AND due, TIMESTAMP '2025-07-01', last_reconciliation_at) AS next_reconciliation_at
FROM (
  SELECT *, CASE
    WHEN s.object_type IS NULL THEN 'no_state'
    WHEN source_count IS NULL OR target_count IS NULL THEN 'unknown_counts'
    WHEN source_count <> target_count THEN 'mismatch'
    WHEN skipped_runs >= 10 THEN 'periodic'
    ELSE 'counts_match'
  END AS reason
  FROM sync_state s FULL JOIN kinds USING (object_type)
)
