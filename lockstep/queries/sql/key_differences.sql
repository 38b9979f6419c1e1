WITH active AS (SELECT DISTINCT object_type, id FROM stored WHERE is_deleted IS NOT TRUE)
SELECT *, 'missing' AS difference FROM listed ANTI JOIN stored USING (object_type, id)
UNION ALL
SELECT *, 'returned' FROM listed SEMI JOIN stored USING (object_type, id) ANTI JOIN active USING (object_type, id)
UNION ALL
SELECT *, 'vanished' FROM active ANTI JOIN listed USING (object_type, id)
