-- Broken references and partition arities over the whole catalog.
WITH keys AS (SELECT DISTINCT tbl_id, integer_idx FROM ms_partition_keys),
vals AS (SELECT DISTINCT part_id, integer_idx FROM ms_partition_key_vals),
nk AS (SELECT tbl_id, count(*) AS nk FROM keys GROUP BY tbl_id),
nv AS (
  SELECT v.part_id, count(*) AS nv, count(k.tbl_id) AS nboth
  FROM vals v JOIN ms_partitions p ON p.part_id = v.part_id
  LEFT JOIN keys k ON k.tbl_id = p.tbl_id AND k.integer_idx = v.integer_idx
  GROUP BY v.part_id
)
SELECT DISTINCT * FROM (
  SELECT 'ms_tbls' AS relation, tbl_id AS id, 'missing_database' AS problem FROM ms_tbls t
  WHERE NOT EXISTS (SELECT 1 FROM ms_dbs d WHERE d.db_id = t.db_id)
  UNION ALL
  SELECT 'ms_tbls', tbl_id, 'missing_storage' FROM ms_tbls t WHERE NOT EXISTS (SELECT 1 FROM ms_sds s WHERE s.sd_id = t.sd_id)
  UNION ALL
  SELECT 'ms_partitions', part_id, 'missing_table' FROM ms_partitions p
  WHERE NOT EXISTS (SELECT 1 FROM ms_tbls t WHERE t.tbl_id = p.tbl_id)
  UNION ALL
  SELECT 'ms_partitions', part_id, 'missing_storage' FROM ms_partitions p
  WHERE NOT EXISTS (SELECT 1 FROM ms_sds s WHERE s.sd_id = p.sd_id)
  UNION ALL
  SELECT 'ms_partition_key_vals', part_id, 'missing_partition' FROM ms_partition_key_vals v
  WHERE NOT EXISTS (SELECT 1 FROM ms_partitions p WHERE p.part_id = v.part_id)
  UNION ALL
  SELECT 'ms_partitions', p.part_id, 'arity_mismatch'
  FROM ms_partitions p LEFT JOIN nv ON nv.part_id = p.part_id LEFT JOIN nk ON nk.tbl_id = p.tbl_id
  WHERE coalesce(nv.nv, 0) <> coalesce(nk.nk, 0) OR coalesce(nv.nboth, 0) <> coalesce(nk.nk, 0)
)
