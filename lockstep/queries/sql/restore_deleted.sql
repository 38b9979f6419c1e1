SELECT * REPLACE (if(restored, false, is_deleted) AS is_deleted, if(restored, NULL, deleted_at) AS deleted_at)
FROM (SELECT *, is_deleted IS TRUE AND id IN (SELECT id FROM contact_listing) AS restored FROM contacts)
