WITH versions AS (
  SELECT *, [email, firstname, lastname, phone, jobtitle, company] AS content
  FROM contact_changes WHERE modified_at IS NOT NULL
  QUALIFY seq = min(seq) OVER (PARTITION BY id, modified_at)
),
starts AS (
  FROM versions QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY modified_at)
)
SELECT id, row_number() OVER by_time AS version_no, email, firstname, lastname, phone, jobtitle, company,
       modified_at AS valid_from, lead(modified_at) OVER by_time AS valid_to
FROM starts
WINDOW by_time AS (PARTITION BY id ORDER BY modified_at)
