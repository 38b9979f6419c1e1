SELECT scan_id, CAST(row_number() OVER (PARTITION BY scan_id ORDER BY page_id, position) AS INTEGER) AS place,
       properties[if(object_type = 'contacts', 'lastmodifieddate', 'hs_lastmodifieddate')] AS version_text
FROM page_records
WHERE endpoint = 'search'
QUALIFY place <= 3 AND version_text <> ''
