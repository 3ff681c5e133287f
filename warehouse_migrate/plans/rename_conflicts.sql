-- Target names reached by two or more different source names.
WITH d AS (
  SELECT db_id, name, name LIKE '%src%' AS sel,
         CASE WHEN name LIKE '%src%' THEN replace(name, '_src_', '_dst_') ELSE name END AS target
  FROM ms_dbs
)
SELECT 'database' AS level, target AS db, NULL::VARCHAR AS tbl, list_sort(list(DISTINCT name)) AS sources
FROM d GROUP BY target HAVING count(DISTINCT name) > 1
UNION ALL
SELECT 'table', d.target, replace(t.tbl_name, '_src_', '_dst_'), list_sort(list(DISTINCT t.tbl_name))
FROM ms_tbls t JOIN d ON d.db_id = t.db_id WHERE d.sel
GROUP BY d.db_id, d.target, replace(t.tbl_name, '_src_', '_dst_') HAVING count(DISTINCT t.tbl_name) > 1
