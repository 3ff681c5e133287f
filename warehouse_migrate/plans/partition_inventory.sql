-- Partition keys paired with values by ordinal, with the partition location.
SELECT p.part_id, d.name AS db, t.tbl_name AS tbl, t.tbl_type, k.integer_idx AS idx, k.pkey_name AS key,
       v.part_key_val AS value, s.location
FROM ms_tbls t
JOIN ms_dbs d ON t.db_id = d.db_id
JOIN ms_partitions p ON p.tbl_id = t.tbl_id
JOIN ms_sds s ON s.sd_id = p.sd_id
JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
JOIN ms_partition_key_vals v ON v.part_id = p.part_id AND v.integer_idx = k.integer_idx
WHERE d.name LIKE '%src%'
