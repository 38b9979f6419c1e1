SELECT object_type, count(*) AS records_seen, count(*) - count(modified_at) AS bad_versions,
       max(modified_at) AS watermark, max(seq) AS last_seq, max(received_at) AS last_received_at
FROM feed GROUP BY object_type
