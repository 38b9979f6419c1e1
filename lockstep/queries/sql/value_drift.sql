FROM (
  SELECT id, unnest(payload) AS column_name,
         unnest([w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company]) AS source_value,
         unnest([c.email, c.firstname, c.lastname, c.phone, c.jobtitle, c.company]) AS stored_value
  FROM text_winners w JOIN collapsed_contacts c USING (id)
  WHERE batch = 'listing' AND object_type = 'contacts' AND is_deleted IS NOT TRUE
)
WHERE source_value IS DISTINCT FROM stored_value
