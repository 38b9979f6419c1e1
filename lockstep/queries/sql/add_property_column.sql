SELECT c.*, properties['lead_stage'] AS lead_stage
FROM contacts c LEFT JOIN (FROM text_winners WHERE batch = 'listing' AND object_type = 'contacts') USING (id)
