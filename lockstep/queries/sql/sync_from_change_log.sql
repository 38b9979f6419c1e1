WITH first_run AS (
  SELECT *, TIMESTAMP '2025-06-28' AS synced_at
  FROM contact_changes JOIN watermarks USING (object_type)
  WHERE received_at <= synced_at AND version_ms <= synced_at AND (since IS NULL OR version_ms >= since)
  QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY version_text DESC, seq)
), second_run AS (
  SELECT *, TIMESTAMP '2025-07-01' AS synced_at
  FROM contact_changes
  JOIN (SELECT object_type, coalesce((SELECT max(version_ms) FROM first_run), since) AS since FROM watermarks)
    USING (object_type)
  WHERE received_at <= synced_at AND version_ms <= synced_at AND (since IS NULL OR version_ms >= since)
  QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY version_text DESC, seq)
), written AS (
  FROM second_run UNION ALL BY NAME FROM first_run ANTI JOIN second_run USING (id)
)
SELECT *, (SELECT count(*) FROM contact_feed f WHERE f.id = t.id AND received_at <= TIMESTAMP '2025-07-01') AS n_logged
FROM (
  SELECT id, w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company, w.created_at, w.modified_at,
         w.synced_at, if(c.id IS NULL, false, is_deleted) AS is_deleted, deleted_at
  FROM written w LEFT JOIN collapsed_contacts c USING (id)
  UNION ALL FROM collapsed_contacts ANTI JOIN written USING (id)
) t
