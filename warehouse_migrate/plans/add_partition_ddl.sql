-- ADD PARTITION statement with explicit location per partition of the kept tables.
WITH inv AS (
  SELECT p.part_id, d.name AS db, t.tbl_name AS tbl, k.integer_idx AS idx, k.pkey_name AS key,
         v.part_key_val AS value, s.location
  FROM ms_tbls t
  JOIN ms_dbs d ON t.db_id = d.db_id
  JOIN ms_partitions p ON p.tbl_id = t.tbl_id
  JOIN ms_sds s ON s.sd_id = p.sd_id
  JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
  JOIN ms_partition_key_vals v ON v.part_id = p.part_id AND v.integer_idx = k.integer_idx
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
specs AS (
  SELECT part_id, db, tbl, location,
         CASE WHEN bool_or(value IS NULL) THEN NULL
              ELSE string_agg(key || '=''' || replace(replace(value, '\', '\\'), '''', '\''') || '''', ',' ORDER BY idx)
         END AS part_spec
  FROM inv GROUP BY part_id, db, tbl, location
)
SELECT part_id, 4::INTEGER AS stage, db, tbl, part_spec,
       CASE WHEN part_spec IS NULL OR location IS NULL THEN NULL ELSE
         'USE ' ||
         CASE WHEN regexp_full_match(db, '[a-z_][a-z0-9_]*') AND db NOT IN ('select', 'order', 'date', 'user')
              THEN db ELSE '`' || replace(db, '`', '``') || '`' END ||
         ';  ALTER TABLE ' ||
         CASE WHEN regexp_full_match(tbl, '[a-z_][a-z0-9_]*') AND tbl NOT IN ('select', 'order', 'date', 'user')
              THEN tbl ELSE '`' || replace(tbl, '`', '``') || '`' END ||
         ' ADD PARTITION (' || part_spec || ') LOCATION ''' ||
         replace(replace(location, '\', '\\'), '''', '\''') || '''; '
       END AS statement,
       CASE WHEN part_spec IS NULL THEN 'null_value' WHEN location IS NULL THEN 'null_location' END AS error
FROM specs
