SELECT * FROM companies WHERE is_deleted
