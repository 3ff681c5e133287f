-- One grouped, ordered count query per kept table with registered partitions.
WITH k AS (
  SELECT d.name AS db, t.tbl_name AS tbl, string_agg(pk.pkey_name, ',' ORDER BY pk.integer_idx) AS key_list
  FROM ms_tbls t
  JOIN ms_dbs d ON t.db_id = d.db_id
  JOIN ms_partition_keys pk ON pk.tbl_id = t.tbl_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
    AND EXISTS (SELECT 1 FROM ms_partitions p WHERE p.tbl_id = t.tbl_id)
  GROUP BY t.tbl_id, d.name, t.tbl_name
)
SELECT 6::INTEGER AS stage, db, tbl, NULL::VARCHAR AS part_spec,
       'SELECT ''' || replace(db, '''', '\''') || ''', ''' || replace(tbl, '''', '\''') || ''', ' || key_list ||
       ', COUNT(*) FROM ' ||
       CASE WHEN regexp_full_match(db, '[a-z_][a-z0-9_]*') AND db NOT IN ('select', 'order', 'date', 'user')
            THEN db ELSE '`' || replace(db, '`', '``') || '`' END || '.' ||
       CASE WHEN regexp_full_match(tbl, '[a-z_][a-z0-9_]*') AND tbl NOT IN ('select', 'order', 'date', 'user')
            THEN tbl ELSE '`' || replace(tbl, '`', '``') || '`' END ||
       ' GROUP BY ' || key_list || ' ORDER BY ' || key_list || ';' AS statement,
       NULL::VARCHAR AS error
FROM k
