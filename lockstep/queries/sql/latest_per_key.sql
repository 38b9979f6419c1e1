SELECT id, n_records, kept.seq AS kept_seq, kept.version_text AS kept_version,
       newest.seq AS newest_seq, newest.modified_at AS newest_at
FROM text_winners kept
JOIN time_winners newest USING (batch, object_type, id)
JOIN (SELECT id, count(*) AS n_records FROM contact_feed GROUP BY id) USING (id)
WHERE batch = 'feed' AND object_type = 'contacts'
