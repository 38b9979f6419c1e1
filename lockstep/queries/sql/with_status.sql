SELECT *, if(is_deleted, '❌ Deleted', '✅ Active') AS status FROM contacts
