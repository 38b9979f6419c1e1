SELECT object_type AS table_name, id, count(*) AS n_rows, count(DISTINCT s) AS n_variants
FROM stored s GROUP BY object_type, id HAVING n_rows > 1
