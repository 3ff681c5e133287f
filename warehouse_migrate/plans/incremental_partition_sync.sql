-- ADD PARTITION rows, relocated and renamed, for partitions registered since 2026-01-01 UTC.
WITH inv AS (
  SELECT p.part_id, d.name AS db, t.tbl_name AS tbl, k.integer_idx AS idx, k.pkey_name AS key,
         v.part_key_val AS value, s.location, p.create_time
  FROM ms_tbls t
  JOIN ms_dbs d ON t.db_id = d.db_id
  JOIN ms_partitions p ON p.tbl_id = t.tbl_id
  JOIN ms_sds s ON s.sd_id = p.sd_id
  JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
  JOIN ms_partition_key_vals v ON v.part_id = p.part_id AND v.integer_idx = k.integer_idx
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
specs AS (
  SELECT part_id, create_time, replace(db, '_src_', '_dst_') AS db, replace(tbl, '_src_', '_dst_') AS tbl,
         replace(replace(location, 'hdfs://nn1.corp.invalid:8020/', 'hdfs://nn9.corp.invalid:9000/'), '_src_', '_dst_') AS location,
         CASE WHEN bool_or(value IS NULL) THEN NULL
              ELSE string_agg(key || '=''' || replace(replace(value, '\', '\\'), '''', '\''') || '''', ',' ORDER BY idx)
         END AS part_spec
  FROM inv GROUP BY part_id, create_time, db, tbl, location
),
parts AS (
  SELECT part_id, create_time, 4::INTEGER AS stage, db, tbl, part_spec,
         CASE WHEN part_spec IS NULL OR location IS NULL THEN NULL ELSE
           'USE ' || CASE WHEN regexp_full_match(db, '[a-z_][a-z0-9_]*') AND db NOT IN ('select', 'order', 'date', 'user') THEN db ELSE '`' || replace(db, '`', '``') || '`' END || ';  ALTER TABLE ' || CASE WHEN regexp_full_match(tbl, '[a-z_][a-z0-9_]*') AND tbl NOT IN ('select', 'order', 'date', 'user') THEN tbl ELSE '`' || replace(tbl, '`', '``') || '`' END ||
           ' ADD PARTITION (' || part_spec || ') LOCATION ''' || replace(replace(location, '\', '\\'), '''', '\''') || '''; '
         END AS statement,
         CASE WHEN part_spec IS NULL THEN 'null_value' WHEN location IS NULL THEN 'null_location' END AS error
  FROM specs
),
dbs AS (
  SELECT 1::INTEGER AS stage, replace(name, '_src_', '_dst_') AS db, NULL::VARCHAR AS tbl, NULL::VARCHAR AS part_spec,
         'CREATE DATABASE IF NOT EXISTS ' || CASE WHEN regexp_full_match(replace(name, '_src_', '_dst_'), '[a-z_][a-z0-9_]*') AND replace(name, '_src_', '_dst_') NOT IN ('select', 'order', 'date', 'user') THEN replace(name, '_src_', '_dst_') ELSE '`' || replace(replace(name, '_src_', '_dst_'), '`', '``') || '`' END || ';' AS statement, NULL::VARCHAR AS error
  FROM ms_dbs WHERE name LIKE '%src%'
),
run_rows AS (
  SELECT stage, db, tbl, part_spec, statement, error FROM dbs
  UNION ALL
  SELECT stage, db, tbl, part_spec, statement, error FROM parts
)
SELECT part_id, stage, db, tbl, part_spec, statement, error FROM parts WHERE create_time >= 1767225600
