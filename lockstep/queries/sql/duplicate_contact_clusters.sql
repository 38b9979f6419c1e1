WITH RECURSIVE people AS (
  SELECT id, nullif(lower(trim(email, ' ')), '') AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM collapsed_contacts WHERE is_deleted IS NOT TRUE
),
links AS (
  SELECT a.id AS a, b.id AS b FROM people a JOIN people b USING (email)
  UNION
  SELECT a.id, b.id FROM people a JOIN people b USING (digits) WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
),
reachable(id, other) AS (
  SELECT id, id FROM people
  UNION SELECT id, b FROM reachable JOIN links ON a = other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
