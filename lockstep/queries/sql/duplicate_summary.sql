SELECT object_type AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(id) AS n_ids,
       count(*) FILTER (n > 1) AS duplicated_ids, n_rows - n_ids AS surplus_rows
FROM kinds LEFT JOIN (SELECT object_type, id, count(*) AS n FROM stored GROUP BY ALL) USING (object_type)
GROUP BY object_type
