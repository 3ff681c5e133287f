-- SHOW CREATE TABLE requests for kept tables and views.
WITH k AS (
  SELECT d.name AS db, t.tbl_name AS tbl
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
)
SELECT 0::INTEGER AS stage, db, tbl, NULL::VARCHAR AS part_spec,
       'SHOW CREATE TABLE ' ||
       CASE WHEN regexp_full_match(db, '[a-z_][a-z0-9_]*') AND db NOT IN ('select', 'order', 'date', 'user')
            THEN db ELSE '`' || replace(db, '`', '``') || '`' END || '.' ||
       CASE WHEN regexp_full_match(tbl, '[a-z_][a-z0-9_]*') AND tbl NOT IN ('select', 'order', 'date', 'user')
            THEN tbl ELSE '`' || replace(tbl, '`', '``') || '`' END || ';' AS statement,
       NULL::VARCHAR AS error
FROM k
