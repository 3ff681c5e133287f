-- Property values of kept tables naming the old URI, rewritten to the new URI.
SELECT p.tbl_id, p.param_key,
       replace(p.param_value, 'hdfs://nn1.corp.invalid:8020/', 'hdfs://nn9.corp.invalid:9000/') AS param_value
FROM ms_table_params p
JOIN ms_tbls t ON t.tbl_id = p.tbl_id
JOIN ms_dbs d ON t.db_id = d.db_id
WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
  AND contains(p.param_value, 'hdfs://nn1.corp.invalid:8020/')
