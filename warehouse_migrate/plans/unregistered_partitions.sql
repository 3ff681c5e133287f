-- Data partitions of the transfers table with rows but no catalog registration.
WITH tbl AS (
  SELECT t.tbl_id FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id WHERE d.name = 'ledger_src_db' AND t.tbl_name = 'transfers'
),
reg AS (
  SELECT (SELECT part_key_val FROM ms_partition_key_vals v WHERE v.part_id = p.part_id AND v.integer_idx = 0) AS ds,
         (SELECT part_key_val FROM ms_partition_key_vals v WHERE v.part_id = p.part_id AND v.integer_idx = 1) AS region
  FROM ms_partitions p JOIN tbl ON p.tbl_id = tbl.tbl_id
),
data AS (SELECT CASE WHEN ds IS NULL OR ds = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE ds::VARCHAR END AS ds, CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region::VARCHAR END AS region, count(*)::BIGINT AS row_count FROM transfers_raw GROUP BY ALL)
SELECT ds, region, row_count FROM data
WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.ds = data.ds AND reg.region = data.region)
