-- Kept-table partitions whose location is not <table location>/<part_name>.
WITH k AS (SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, ts.location AS table_location
           FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id LEFT JOIN ms_sds ts ON ts.sd_id = t.sd_id WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE')
SELECT p.part_id, k.db, k.tbl, p.part_name, k.table_location, s.location
FROM ms_partitions p JOIN k ON k.tbl_id = p.tbl_id JOIN ms_sds s ON s.sd_id = p.sd_id
WHERE s.location IS NOT NULL
  AND (CASE WHEN ends_with(s.location, '/') THEN s.location[1:len(s.location) - 1] ELSE s.location END)
      IS DISTINCT FROM (k.table_location || '/' || p.part_name)
