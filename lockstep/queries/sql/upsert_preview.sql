SELECT id, seq,
       CASE WHEN is_new THEN 'insert' WHEN is_stale THEN 'stale' WHEN len(changed) > 0 THEN 'update'
            ELSE 'unchanged' END AS action,
       CAST(len(changed) AS INTEGER) AS n_changed,
       CAST(len([pair FOR pair IN changed IF pair[1] IS NULL]) AS INTEGER) AS n_blanked,
       on_tombstone
FROM (
  SELECT id, seq, c.id IS NULL AS is_new, w.modified_at < c.modified_at AS is_stale, is_deleted IS TRUE AS on_tombstone,
         [pair FOR pair IN list_zip([w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company],
                                    [c.email, c.firstname, c.lastname, c.phone, c.jobtitle, c.company])
          IF c.id IS NOT NULL AND pair[1] IS DISTINCT FROM pair[2]] AS changed
  FROM text_winners w LEFT JOIN collapsed_contacts c USING (id)
  WHERE batch = 'pending' AND object_type = 'contacts'
)
