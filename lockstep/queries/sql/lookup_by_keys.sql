SELECT seq, id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at
FROM records ANTI JOIN (FROM contacts WHERE is_deleted IS NOT TRUE) USING (id)
WHERE origin = 'listing' AND object_type = 'contacts'
