-- Dependency depth of each view of the selected databases; null on or behind a reference cycle.
WITH RECURSIVE names AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
),
views AS (
  SELECT tbl_id, coalesce(view_expanded_text, '') AS txt FROM ms_tbls WHERE tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW')
),
raw_refs AS (
  SELECT tbl_id AS view_id,
         regexp_extract_all(txt, '`([^`]*)`\.`([^`]*)`', 1) AS dbs,
         regexp_extract_all(txt, '`([^`]*)`\.`([^`]*)`', 2) AS tbls
  FROM views
),
refs AS (
  SELECT DISTINCT r.view_id, n.tbl_id AS ref_id
  FROM (SELECT view_id, unnest(dbs) AS db, unnest(tbls) AS tbl FROM raw_refs) r
  JOIN names n ON n.db = r.db AND n.tbl = r.tbl
),
walk(start, cur, path, cyc) AS (
  SELECT tbl_id, tbl_id, [tbl_id], false FROM views
  UNION ALL
  SELECT w.start, r.ref_id, list_append(w.path, r.ref_id), list_contains(w.path, r.ref_id)
  FROM walk w JOIN refs r ON r.view_id = w.cur JOIN views v ON v.tbl_id = r.ref_id
  WHERE NOT w.cyc
),
depths AS (
  SELECT start AS tbl_id, CASE WHEN bool_or(cyc) THEN NULL ELSE max(len(path)) END AS depth FROM walk GROUP BY start
)
SELECT n.tbl_id, n.db, n.tbl, d.depth::INTEGER AS depth
FROM depths d JOIN names n ON n.tbl_id = d.tbl_id
WHERE n.db LIKE '%src%'
