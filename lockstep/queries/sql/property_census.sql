SELECT object_type, property, count(*) AS n_present, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, CAST(max(length(value)) AS INTEGER) AS max_length,
       min(received_at) AS first_seen,
       bool_or(list_contains(payload, property) OR property IN ('createdate', version_property)) AS synced
FROM (SELECT *, unnest(map_keys(properties)) AS property, unnest(map_values(properties)) AS value FROM feed)
GROUP BY object_type, property
