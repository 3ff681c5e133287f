-- Registered partitions of the transfers table that hold no rows.
WITH tbl AS (
  SELECT t.tbl_id FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id WHERE d.name = 'ledger_src_db' AND t.tbl_name = 'transfers'
),
reg AS (
  SELECT p.part_id,
         (SELECT part_key_val FROM ms_partition_key_vals v WHERE v.part_id = p.part_id AND v.integer_idx = 0) AS ds,
         (SELECT part_key_val FROM ms_partition_key_vals v WHERE v.part_id = p.part_id AND v.integer_idx = 1) AS region,
         s.location
  FROM ms_partitions p JOIN tbl ON p.tbl_id = tbl.tbl_id LEFT JOIN ms_sds s ON s.sd_id = p.sd_id
),
data AS (SELECT DISTINCT CASE WHEN ds IS NULL OR ds = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE ds::VARCHAR END AS ds, CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region::VARCHAR END AS region FROM transfers_raw)
SELECT part_id, ds, region, location FROM reg
WHERE NOT EXISTS (SELECT 1 FROM data WHERE data.ds = reg.ds AND data.region = reg.region)
