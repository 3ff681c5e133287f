-- Registered partitions per selected table and UTC day of creation.
SELECT CAST(to_timestamp(p.create_time) AT TIME ZONE 'UTC' AS DATE) AS day, t.tbl_id, d.name AS db, t.tbl_name AS tbl,
       count(*)::BIGINT AS n_partitions
FROM ms_partitions p JOIN ms_tbls t ON t.tbl_id = p.tbl_id JOIN ms_dbs d ON d.db_id = t.db_id
WHERE d.name LIKE '%src%'
GROUP BY 1, 2, 3, 4
