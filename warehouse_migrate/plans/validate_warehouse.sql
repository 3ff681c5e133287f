-- Counts that differ between the sides, whole tables and partitions alike.
WITH kept AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, t.tbl_id IN (SELECT tbl_id FROM ms_partitions WHERE tbl_id IS NOT NULL) AS parted
  FROM ms_tbls t JOIN ms_dbs d ON d.db_id = t.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
found AS (
  SELECT r.tbl_id, r.side,
         CASE WHEN k.parted THEN [CASE WHEN v IS NULL OR v = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE v END FOR v IN r.key_vals] END AS key_vals
  FROM warehouse_rows r JOIN (SELECT DISTINCT tbl_id, parted FROM kept) k ON k.tbl_id = r.tbl_id
),
per_key AS (
  SELECT tbl_id, key_vals, count(*) FILTER (side = 'source') AS s, count(*) FILTER (side = 'target') AS t FROM found GROUP BY ALL
)
SELECT k.tbl_id, replace(k.db, '_src_', '_dst_') AS db, replace(k.tbl, '_src_', '_dst_') AS tbl, p.key_vals,
       CASE WHEN k.parted THEN nullif(p.s, 0) ELSE p.s END AS source_count,
       CASE WHEN k.parted THEN nullif(p.t, 0) ELSE p.t END AS target_count,
       CASE WHEN k.parted AND p.t = 0 THEN 'missing_in_target' WHEN k.parted AND p.s = 0 THEN 'missing_in_source' ELSE 'count_mismatch' END AS status
FROM per_key p JOIN kept k ON k.tbl_id = p.tbl_id WHERE p.s <> p.t
