-- Per selected table with partitions: partition and folder counts, first and last created.
SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, count(*) AS n_partitions, count(DISTINCT s.location) AS n_locations,
       to_timestamp(min(p.create_time))::TIMESTAMP AS first_created, to_timestamp(max(p.create_time))::TIMESTAMP AS last_created
FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
JOIN ms_partitions p ON p.tbl_id = t.tbl_id LEFT JOIN ms_sds s ON s.sd_id = p.sd_id
WHERE d.name LIKE '%src%'
GROUP BY t.tbl_id, d.name, t.tbl_name
