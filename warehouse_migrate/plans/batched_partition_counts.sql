-- Rows per partition of each source table that has registered partitions, with its count batch.
WITH RECURSIVE w AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl,
         coalesce((SELECT count(*) FROM ms_partitions p WHERE p.tbl_id = t.tbl_id), 0) AS n
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
t AS (
  SELECT tbl_id, db, tbl, CASE WHEN n = 0 THEN 1 ELSE n END::BIGINT AS weight,
         row_number() OVER (ORDER BY db, tbl, tbl_id) AS pos
  FROM w
),
walk(pos, batch, total) AS (
  SELECT pos, 1, weight FROM t WHERE pos = 1
  UNION ALL
  SELECT t.pos,
         CASE WHEN w.total + t.weight > 20000 THEN w.batch + 1 ELSE w.batch END,
         CASE WHEN w.total + t.weight > 20000 THEN t.weight ELSE w.total + t.weight END
  FROM walk w JOIN t ON t.pos = w.pos + 1
),
counted AS (
  SELECT walk.batch::INTEGER AS batch, t.tbl_id, t.db, t.tbl FROM t JOIN walk ON walk.pos = t.pos
  WHERE t.tbl_id IN (SELECT tbl_id FROM ms_partitions)
),
keyed AS (
  SELECT tbl_id, key_vals FROM warehouse_rows WHERE side = 'source'
  UNION ALL
  SELECT c.tbl_id, [x.ds, x.region] FROM transfers_raw x JOIN counted c ON c.db = 'ledger_src_db' AND c.tbl = 'transfers'
),
named AS (
  SELECT tbl_id, [CASE WHEN v IS NULL OR v = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE v END FOR v IN key_vals] AS key_vals FROM keyed
)
SELECT c.batch, c.tbl_id, c.db, c.tbl, n.key_vals, count(*) AS row_count
FROM named n JOIN counted c ON c.tbl_id = n.tbl_id GROUP BY ALL
