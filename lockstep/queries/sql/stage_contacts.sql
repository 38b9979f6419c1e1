SELECT seq, id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at,
       TIMESTAMP '2025-07-01' AS synced_at, false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at,
       concat_ws(',',
         if(length(id) > 50, 'id', NULL),
         if(length(email) > 255, 'email', NULL),
         if(length(firstname) > 255, 'firstname', NULL),
         if(length(lastname) > 255, 'lastname', NULL),
         if(length(phone) > 50, 'phone', NULL),
         if(length(jobtitle) > 255, 'jobtitle', NULL),
         if(length(company) > 255, 'company', NULL)) AS too_long,
       too_long <> '' AS quarantined,
       if(created_text <> '' AND created_at IS NULL, 1, 0)
         + if(version_text <> '' AND modified_at IS NULL, 1, 0) AS bad_times
FROM contact_changes
