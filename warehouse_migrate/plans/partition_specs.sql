-- Each partition's ordered (idx, key, value) pairs and its k='v' spec.
WITH inv AS (
  SELECT p.part_id, d.name AS db, t.tbl_name AS tbl, k.integer_idx AS idx, k.pkey_name AS key,
         v.part_key_val AS value, s.location
  FROM ms_tbls t
  JOIN ms_dbs d ON t.db_id = d.db_id
  JOIN ms_partitions p ON p.tbl_id = t.tbl_id
  JOIN ms_sds s ON s.sd_id = p.sd_id
  JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
  JOIN ms_partition_key_vals v ON v.part_id = p.part_id AND v.integer_idx = k.integer_idx
  WHERE d.name LIKE '%src%'
)
SELECT part_id, db, tbl,
       list({'idx': idx, 'key': key, 'value': value} ORDER BY idx) AS pairs,
       CASE WHEN bool_or(value IS NULL) THEN NULL
            ELSE string_agg(key || '=''' || replace(replace(value, '\', '\\'), '''', '\''') || '''', ',' ORDER BY idx)
       END AS part_spec,
       location
FROM inv GROUP BY part_id, db, tbl, location
