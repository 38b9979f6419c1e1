WITH active AS (SELECT DISTINCT id FROM contacts WHERE is_deleted IS NOT TRUE),
gone AS (FROM active ANTI JOIN contact_listing USING (id)),
allowed AS (FROM gone WHERE 10 * (SELECT count(*) FROM gone) <= (SELECT count(*) FROM active))
SELECT * REPLACE (
  if(flagged_now, true, is_deleted) AS is_deleted,
  if(flagged_now, TIMESTAMP '2025-07-01', deleted_at) AS deleted_at)
FROM (SELECT *, id IN (FROM allowed) AS flagged_now FROM contacts)
