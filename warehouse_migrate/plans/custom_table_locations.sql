-- Kept tables whose location is not <database location>/<table name>.
SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, d.db_location_uri AS db_location, s.location
FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id JOIN ms_sds s ON s.sd_id = t.sd_id
WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE' AND s.location IS NOT NULL
  AND (CASE WHEN ends_with(s.location, '/') THEN s.location[1:len(s.location) - 1] ELSE s.location END)
      IS DISTINCT FROM ((CASE WHEN ends_with(d.db_location_uri, '/') THEN d.db_location_uri[1:len(d.db_location_uri) - 1]
                              ELSE d.db_location_uri END) || '/' || t.tbl_name)
