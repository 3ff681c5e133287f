-- Storage settings of every kept table that is no view, relocated and renamed.
WITH kept AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, t.sd_id
  FROM ms_tbls t JOIN ms_dbs d ON d.db_id = t.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type NOT IN ('INDEX_TABLE', 'VIRTUAL_VIEW', 'MATERIALIZED_VIEW')
),
props AS (
  SELECT serde_id,
         list({'key': param_key,
               'value': replace(replace(param_value, 'hdfs://nn1.corp.invalid:8020/', 'hdfs://nn9.corp.invalid:9000/'), '_src_', '_dst_')}
              ORDER BY param_key) AS serde_props
  FROM ms_serde_params GROUP BY serde_id
),
buckets AS (SELECT sd_id, list(bucket_col_name ORDER BY integer_idx) AS cols FROM ms_bucketing_cols GROUP BY sd_id),
sorts AS (
  SELECT sd_id, list(column_name || CASE WHEN "order" = 0 THEN ' DESC' ELSE ' ASC' END ORDER BY integer_idx) AS cols
  FROM ms_sort_cols GROUP BY sd_id
)
SELECT k.tbl_id, replace(k.db, '_src_', '_dst_') AS db, replace(k.tbl, '_src_', '_dst_') AS tbl,
       replace(replace(s.location, 'hdfs://nn1.corp.invalid:8020/', 'hdfs://nn9.corp.invalid:9000/'), '_src_', '_dst_') AS location,
       s.input_format, s.output_format, e.slib AS serde, coalesce(p.serde_props, []) AS serde_props,
       CASE WHEN s.num_buckets > 0 THEN s.num_buckets END AS num_buckets,
       coalesce(CASE WHEN s.num_buckets > 0 THEN b.cols END, []) AS bucket_cols,
       coalesce(CASE WHEN s.num_buckets > 0 THEN o.cols END, []) AS sort_cols
FROM kept k
LEFT JOIN ms_sds s ON s.sd_id = k.sd_id
LEFT JOIN ms_serdes e ON e.serde_id = s.serde_id
LEFT JOIN props p ON p.serde_id = s.serde_id
LEFT JOIN buckets b ON b.sd_id = k.sd_id
LEFT JOIN sorts o ON o.sd_id = k.sd_id
