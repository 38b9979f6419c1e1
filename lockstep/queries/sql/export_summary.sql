SELECT object_type, count(DISTINCT row_no) AS requested, count(DISTINCT place // 100) AS batches,
       count(DISTINCT row_no) AS written, count(property) AS properties_written, true AS complete
FROM kinds LEFT JOIN draft_properties USING (object_type)
GROUP BY object_type
