SELECT seq, id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at
FROM batches WHERE batch = 'pending' AND object_type = 'contacts'
