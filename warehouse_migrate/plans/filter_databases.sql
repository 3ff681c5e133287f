-- Databases whose name matches the migration pattern (case-sensitive LIKE).
SELECT db_id, name FROM ms_dbs WHERE name LIKE '%src%'
