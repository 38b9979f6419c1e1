SELECT object_type AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before,
       count(*) FILTER (n > 1) AS duplicated_ids, rows_before - count(id) AS surplus_rows,
       count(id) AS rows_after, count(id) AS ids_after, true AS clean
FROM kinds LEFT JOIN (SELECT object_type, id, count(*) AS n FROM stored GROUP BY ALL) USING (object_type)
GROUP BY object_type
