SELECT id, modified_at,
       replace(strftime(modified_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS iso_text,
       epoch_us(modified_at) // 1000 AS epoch_ms
FROM contacts
