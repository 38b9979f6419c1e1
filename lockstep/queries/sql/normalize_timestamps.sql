SELECT seq, property, properties[property] AS raw_text,
       CASE WHEN coalesce(raw_text, '') = '' THEN 'missing' WHEN time IS NULL THEN 'invalid'
            WHEN contains(raw_text, '-') THEN 'iso' ELSE 'epoch' END AS form,
       time AS utc_time
FROM (SELECT *, unnest(['createdate', 'lastmodifieddate']) AS property FROM contact_feed)
LEFT JOIN times ON text = properties[property]
