WITH applied AS (
  SELECT id, w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company, w.created_at, w.modified_at,
         TIMESTAMP '2025-07-01' AS synced_at, if(c.id IS NULL, false, is_deleted) AS is_deleted, deleted_at
  FROM time_winners w LEFT JOIN collapsed_contacts c USING (id)
  WHERE batch = 'feed' AND object_type = 'contacts' AND w.modified_at >= coalesce(c.modified_at, w.modified_at)
)
FROM applied UNION ALL FROM collapsed_contacts ANTI JOIN applied USING (id)
