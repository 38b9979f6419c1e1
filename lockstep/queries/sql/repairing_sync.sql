WITH applied AS (
  SELECT w.* FROM time_winners w LEFT JOIN collapsed_contacts c USING (id)
  WHERE batch = 'pending' AND object_type = 'contacts' AND (w.modified_at < c.modified_at) IS NOT TRUE
),
written AS (
  FROM applied
  UNION ALL
  FROM time_winners ANTI JOIN applied USING (id) ANTI JOIN contacts USING (id)
  WHERE batch = 'listing' AND object_type = 'contacts'
),
merged AS (
  SELECT id, w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company, w.created_at, w.modified_at,
         TIMESTAMP '2025-07-01' AS synced_at, if(c.id IS NULL, false, is_deleted) AS is_deleted, deleted_at
  FROM written w LEFT JOIN collapsed_contacts c USING (id)
  UNION ALL
  FROM collapsed_contacts ANTI JOIN written USING (id)
)
SELECT * EXCLUDE (is_listed, flips) REPLACE (
  if(flips, NOT is_listed, is_deleted) AS is_deleted,
  CASE WHEN NOT flips THEN deleted_at WHEN NOT is_listed THEN TIMESTAMP '2025-07-01' END AS deleted_at)
FROM (
  SELECT *, is_listed = (is_deleted IS TRUE) AS flips
  FROM (SELECT *, id IN (SELECT id FROM contact_listing) AS is_listed FROM merged)
)
