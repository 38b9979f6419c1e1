WITH answers AS (
  SELECT * FROM (
    SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq
    FROM records WHERE object_type = 'contacts' AND endpoint = 'batch_read'
  )
  QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY seq = first_seq AND coalesce(version_text, '') = '' DESC, version_text DESC NULLS LAST, seq)
), absent AS (
  SELECT id FROM contact_listing EXCEPT SELECT id FROM contacts
), outcomes AS (
  SELECT id, CASE WHEN is_listed = is_active THEN 'kept' WHEN is_listed THEN 'returned' ELSE 'vanished' END AS outcome
  FROM (
    SELECT *, id IN (SELECT id FROM contact_listing) AS is_listed
    FROM (SELECT id, bool_or(is_deleted IS NOT TRUE) AS is_active FROM contacts GROUP BY id)
  )
)
SELECT * REPLACE (
  if(outcome = 'vanished', true, is_deleted) AS is_deleted,
  if(outcome = 'vanished', TIMESTAMP '2025-07-01', deleted_at) AS deleted_at)
FROM collapsed_contacts JOIN outcomes USING (id)
UNION ALL BY NAME
SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at,
       TIMESTAMP '2025-07-01' AS synced_at, false AS is_deleted, 'recovered' AS outcome
FROM answers SEMI JOIN absent USING (id)
UNION ALL BY NAME
SELECT id, 'unfetched' AS outcome FROM absent ANTI JOIN answers USING (id)
