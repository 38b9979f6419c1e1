SELECT c.*, n_rows, id NOT IN (SELECT id FROM (FROM contacts INTERSECT FROM collapsed_contacts)) AS mixed
FROM collapsed_contacts c JOIN (SELECT id, count(*) AS n_rows FROM contacts GROUP BY id) USING (id)
