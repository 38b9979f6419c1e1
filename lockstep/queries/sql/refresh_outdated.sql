WITH refreshed AS (
  SELECT id, w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company, w.created_at, w.modified_at,
         TIMESTAMP '2025-07-01' AS synced_at, is_deleted, deleted_at, true AS refreshed
  FROM time_winners w JOIN collapsed_contacts c USING (id)
  WHERE batch = 'listing' AND object_type = 'contacts'
    AND (c.modified_at IS NULL OR w.modified_at >= c.modified_at)
    AND [w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company]
        IS DISTINCT FROM [c.email, c.firstname, c.lastname, c.phone, c.jobtitle, c.company]
)
FROM refreshed UNION ALL SELECT *, false FROM collapsed_contacts ANTI JOIN refreshed USING (id)
