-- Kept-table partitions whose input format or SerDe differs from their table's.
WITH k AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, s.input_format AS table_format, se.slib AS table_serde
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
  LEFT JOIN ms_sds s ON s.sd_id = t.sd_id LEFT JOIN ms_serdes se ON se.serde_id = s.serde_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
)
SELECT p.part_id, k.db, k.tbl, k.table_format, s.input_format AS partition_format, k.table_serde, se.slib AS partition_serde
FROM ms_partitions p JOIN k ON k.tbl_id = p.tbl_id JOIN ms_sds s ON s.sd_id = p.sd_id
LEFT JOIN ms_serdes se ON se.serde_id = s.serde_id
WHERE s.input_format IS DISTINCT FROM k.table_format OR se.slib IS DISTINCT FROM k.table_serde
