-- Kept-table partitions whose ADD PARTITION statement cannot be built.
WITH inv AS (
  SELECT p.part_id, d.name AS db, t.tbl_name AS tbl, v.part_key_val AS value, s.location
  FROM ms_tbls t
  JOIN ms_dbs d ON t.db_id = d.db_id
  JOIN ms_partitions p ON p.tbl_id = t.tbl_id
  JOIN ms_sds s ON s.sd_id = p.sd_id
  JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
  JOIN ms_partition_key_vals v ON v.part_id = p.part_id AND v.integer_idx = k.integer_idx
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
specs AS (
  SELECT part_id, db, tbl, bool_or(value IS NULL) AS null_value, bool_or(location IS NULL) AS null_location
  FROM inv GROUP BY part_id, db, tbl
)
SELECT part_id, db, tbl, CASE WHEN null_value THEN 'null_value' ELSE 'null_location' END AS error
FROM specs WHERE null_value OR null_location
