SELECT page_id, position, object_type, id, CAST(cardinality(properties) AS INTEGER) AS n_properties,
       properties[if(object_type = 'contacts', 'lastmodifieddate', 'hs_lastmodifieddate')] AS version_text
FROM page_records
