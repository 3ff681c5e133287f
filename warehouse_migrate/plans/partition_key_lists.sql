-- Key names of each partitioned table in ordinal order.
SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl,
       list(k.pkey_name ORDER BY k.integer_idx) AS keys,
       string_agg(k.pkey_name, ',' ORDER BY k.integer_idx) AS key_list
FROM ms_tbls t
JOIN ms_dbs d ON t.db_id = d.db_id
JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
WHERE d.name LIKE '%src%' AND EXISTS (SELECT 1 FROM ms_partitions p WHERE p.tbl_id = t.tbl_id)
GROUP BY t.tbl_id, d.name, t.tbl_name
