SELECT object_type, seq, id, version_text, received_at
FROM (
  SELECT *, coalesce(modified_at < since - INTERVAL 7 DAY, false) AS is_old
  FROM feed JOIN watermarks USING (object_type)
)
QUALIFY NOT is_old
     OR 1 = row_number() OVER (PARTITION BY object_type, id, is_old ORDER BY modified_at DESC, seq)
