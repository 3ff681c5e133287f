-- Kept table and partition locations that do not contain the old URI.
WITH k AS (SELECT t.tbl_id, t.sd_id, d.name AS db, t.tbl_name AS tbl FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'),
o AS (
  SELECT 'table' AS kind, tbl_id AS id, db, tbl, sd_id FROM k
  UNION ALL
  SELECT 'partition', p.part_id, k.db, k.tbl, p.sd_id FROM ms_partitions p JOIN k ON k.tbl_id = p.tbl_id
)
SELECT o.kind, o.id, o.db, o.tbl, s.location FROM o JOIN ms_sds s ON s.sd_id = o.sd_id
WHERE s.location IS NOT NULL AND NOT contains(s.location, 'hdfs://nn1.corp.invalid:8020/')
