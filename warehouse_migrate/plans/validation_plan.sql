-- Count queries per kept table for the source, and renamed copies for the target.
WITH kept AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl,
         EXISTS (SELECT 1 FROM ms_partitions p WHERE p.tbl_id = t.tbl_id) AS partitioned
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
kl AS (
  SELECT tbl_id, string_agg(pkey_name, ',' ORDER BY integer_idx) AS key_list FROM ms_partition_keys GROUP BY tbl_id
),
src AS (
  SELECT 'source' AS side, 5::INTEGER AS stage, db, tbl,
         'SELECT ''' || replace(db, '''', '\''') || ''', ''' || replace(tbl, '''', '\''') || ''', COUNT(*) FROM ' ||
         CASE WHEN regexp_full_match(db, '[a-z_][a-z0-9_]*') AND db NOT IN ('select', 'order', 'date', 'user') THEN db ELSE '`' || replace(db, '`', '``') || '`' END || '.' || CASE WHEN regexp_full_match(tbl, '[a-z_][a-z0-9_]*') AND tbl NOT IN ('select', 'order', 'date', 'user') THEN tbl ELSE '`' || replace(tbl, '`', '``') || '`' END || ';' AS statement
  FROM kept WHERE NOT partitioned
  UNION ALL
  SELECT 'source', 6, db, tbl,
         'SELECT ''' || replace(db, '''', '\''') || ''', ''' || replace(tbl, '''', '\''') || ''', ' || key_list ||
         ', COUNT(*) FROM ' || CASE WHEN regexp_full_match(db, '[a-z_][a-z0-9_]*') AND db NOT IN ('select', 'order', 'date', 'user') THEN db ELSE '`' || replace(db, '`', '``') || '`' END || '.' || CASE WHEN regexp_full_match(tbl, '[a-z_][a-z0-9_]*') AND tbl NOT IN ('select', 'order', 'date', 'user') THEN tbl ELSE '`' || replace(tbl, '`', '``') || '`' END ||
         ' GROUP BY ' || key_list || ' ORDER BY ' || key_list || ';'
  FROM kept JOIN kl ON kl.tbl_id = kept.tbl_id WHERE partitioned
)
SELECT side, stage, db, tbl, statement FROM src
UNION ALL
SELECT 'target', stage, replace(db, '_src_', '_dst_'), replace(tbl, '_src_', '_dst_'), replace(statement, '_src_', '_dst_') FROM src
