-- Keys of selected tables that have at least one registered partition.
SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, t.tbl_type, k.integer_idx AS idx, k.pkey_name AS key
FROM ms_tbls t
JOIN ms_dbs d ON t.db_id = d.db_id
JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
WHERE d.name LIKE '%src%' AND EXISTS (SELECT 1 FROM ms_partitions p WHERE p.tbl_id = t.tbl_id)
