SELECT id, email, firstname, lastname, phone, jobtitle, company,
       created_at, modified_at, synced_at, is_deleted, deleted_at
FROM reconciled WHERE object_type = 'contacts'
