-- Kept tables in name order, packed next-fit into batches of at most 20000 partitions.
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
)
SELECT t.tbl_id, t.db, t.tbl, t.weight, walk.batch::INTEGER AS batch FROM t JOIN walk ON walk.pos = t.pos
