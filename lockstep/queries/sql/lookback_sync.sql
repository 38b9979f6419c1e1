WITH newest AS (
  FROM contact_changes JOIN watermarks USING (object_type)
  WHERE version_ms <= TIMESTAMP '2025-07-01' AND (since IS NULL OR version_ms >= since - INTERVAL 7 DAY)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, seq) = 1
),
applied AS (
  SELECT id, w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company, w.created_at, w.modified_at,
         TIMESTAMP '2025-07-01' AS synced_at, if(c.id IS NULL, false, is_deleted) AS is_deleted, deleted_at
  FROM newest w LEFT JOIN collapsed_contacts c USING (id)
  WHERE (w.modified_at < c.modified_at) IS NOT TRUE
)
FROM applied UNION ALL FROM collapsed_contacts ANTI JOIN applied USING (id)
