SELECT place // 100 + 1 AS batch_no, CAST(place % 100 + 1 AS INTEGER) AS position, property, value
FROM draft_properties WHERE object_type = 'contacts'
