-- Per kept table: registered partitions and the rows and bytes its statistics record.
WITH k AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, t.tbl_type
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'
),
pc AS (SELECT tbl_id, count(*) AS n FROM ms_partitions GROUP BY tbl_id),
st AS (
  SELECT tbl_id,
         max(CASE WHEN param_key = 'numRows' THEN TRY_CAST(param_value AS BIGINT) END) AS num_rows,
         max(CASE WHEN param_key = 'totalSize' THEN TRY_CAST(param_value AS BIGINT) END) AS total_bytes
  FROM ms_table_params GROUP BY tbl_id
)
SELECT k.tbl_id, k.db, k.tbl, k.tbl_type, coalesce(pc.n, 0)::BIGINT AS n_partitions, st.num_rows, st.total_bytes
FROM k LEFT JOIN pc ON pc.tbl_id = k.tbl_id LEFT JOIN st ON st.tbl_id = k.tbl_id
