SELECT row_no, email_key,
       CASE WHEN email_key IS NULL THEN 'no_email' WHEN existing_id IS NOT NULL THEN 'exists'
            WHEN row_number() OVER (PARTITION BY email_key ORDER BY row_no) > 1 THEN 'repeat'
            ELSE 'create' END AS decision,
       existing_id
FROM (SELECT row_no, nullif(lower(trim(email, ' ')), '') AS email_key FROM contact_drafts)
LEFT JOIN (
  SELECT lower(trim(email, ' ')) AS email_key, min(id) AS existing_id
  FROM contacts WHERE is_deleted IS NOT TRUE GROUP BY ALL
) USING (email_key)
