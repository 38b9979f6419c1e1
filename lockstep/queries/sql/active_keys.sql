SELECT DISTINCT object_type, id FROM stored WHERE is_deleted IS NOT TRUE
