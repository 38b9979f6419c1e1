SELECT seq, id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at
FROM records WHERE origin = 'listing' AND object_type = 'contacts'
