WITH cells AS (
  SELECT start, level, (epoch_ms(version_ms) - start) * (1 << level) // 21600000 AS cell, count(*) AS n_rows
  FROM (
    SELECT version_ms, coalesce(epoch_ms(since), 0) AS start, unnest(range(16)) AS level
    FROM batches JOIN watermarks USING (object_type)
    WHERE batch = 'pending' AND object_type = 'contacts'
  )
  WHERE epoch_ms(version_ms) >= start
  GROUP BY ALL
)
SELECT cap,
       epoch_ms(c.start + CAST(ceil(c.cell * (21600000 / (1 << c.level))) AS BIGINT)) AS lo,
       epoch_ms(c.start + CAST(ceil((c.cell + 1) * (21600000 / (1 << c.level))) AS BIGINT)) AS hi,
       CAST(c.level AS INTEGER) AS level, c.n_rows, c.n_rows >= cap AS over_cap
FROM (SELECT *, unnest([10000, 50]) AS cap FROM cells) c
LEFT JOIN cells parent ON parent.level = c.level - 1 AND parent.cell = c.cell // 2
WHERE (c.n_rows < cap OR c.level = 15) AND (c.level = 0 OR parent.n_rows >= cap)
