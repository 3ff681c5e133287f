-- Tables and views kept by a migration: index tables and null types dropped.
SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, t.tbl_type
FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
