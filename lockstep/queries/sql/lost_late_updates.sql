SELECT id, seq, w.modified_at AS lost_version, received_at, c.modified_at AS stored_version
FROM time_winners w JOIN watermarks USING (object_type) JOIN collapsed_contacts c USING (id)
WHERE batch = 'feed' AND object_type = 'contacts'
  AND lost_version < since AND (stored_version >= lost_version) IS NOT TRUE
