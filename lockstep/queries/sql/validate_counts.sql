SELECT *, source_count - target_count AS difference, source_count = target_count AS counts_match
FROM (
  SELECT object_type,
         (SELECT count(*) FROM listed l WHERE l.object_type = k.object_type) AS source_count,
         (SELECT count(*) FROM stored s WHERE s.object_type = k.object_type AND is_deleted IS NOT TRUE) AS target_count
  FROM kinds k
)
