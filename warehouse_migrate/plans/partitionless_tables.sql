-- Selected tables with no registered partition.
SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, t.tbl_type
FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
WHERE d.name LIKE '%src%' AND NOT EXISTS (SELECT 1 FROM ms_partitions p WHERE p.tbl_id = t.tbl_id)
