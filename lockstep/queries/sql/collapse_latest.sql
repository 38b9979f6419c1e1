SELECT *, count(*) OVER (PARTITION BY id) AS n_rows
FROM companies
QUALIFY 1 = row_number() OVER (
  PARTITION BY id
  ORDER BY synced_at DESC, modified_at DESC, name DESC, domain DESC, industry DESC, city DESC,
           country DESC, created_at DESC, is_deleted DESC, deleted_at DESC)
