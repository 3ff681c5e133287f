-- Per selected database: tables by kind and registered partitions.
WITH pc AS (SELECT tbl_id, count(*) AS n FROM ms_partitions GROUP BY tbl_id)
SELECT d.db_id, d.name AS db,
       count(t.tbl_id) FILTER (WHERE t.tbl_type IN ('MANAGED_TABLE', 'EXTERNAL_TABLE'))::BIGINT AS n_tables,
       count(t.tbl_id) FILTER (WHERE t.tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW'))::BIGINT AS n_views,
       count(t.tbl_id) FILTER (WHERE t.tbl_type = 'INDEX_TABLE')::BIGINT AS n_indexes,
       count(t.tbl_id) FILTER (WHERE t.tbl_type IS NULL OR t.tbl_type NOT IN
         ('MANAGED_TABLE', 'EXTERNAL_TABLE', 'VIRTUAL_VIEW', 'MATERIALIZED_VIEW', 'INDEX_TABLE'))::BIGINT AS n_other,
       coalesce(sum(pc.n), 0)::BIGINT AS n_partitions
FROM ms_dbs d LEFT JOIN ms_tbls t ON t.db_id = d.db_id LEFT JOIN pc ON pc.tbl_id = t.tbl_id
WHERE d.name LIKE '%src%'
GROUP BY d.db_id, d.name
