WITH kept AS (
  SELECT t.tbl_id, t.sd_id FROM ms_tbls t JOIN ms_dbs d USING (db_id)
  WHERE d.name LIKE '%src%' AND t.tbl_type IS NOT NULL AND t.tbl_type <> 'INDEX_TABLE'
), sd AS (
  SELECT sd_id FROM kept UNION SELECT p.sd_id FROM ms_partitions p JOIN kept k USING (tbl_id)
), loc AS (
  SELECT DISTINCT rtrim(location, '/') AS src,
         rtrim(replace(replace(location, 'hdfs://nn1.corp.invalid:8020/', 'hdfs://nn9.corp.invalid:9000/'), '_src_', '_dst_'), '/') AS dst
  FROM ms_sds JOIN sd USING (sd_id) WHERE location IS NOT NULL
), parts AS (
  SELECT src, dst, string_split(src, '/') AS p FROM loc
), above AS (
  SELECT src, dst, array_to_string(p[1:i], '/') AS up
  FROM (SELECT src, dst, p, unnest(range(1, len(p))) AS i FROM parts)
)
SELECT src AS source_location, dst AS target_location
FROM loc
WHERE src <> dst AND NOT EXISTS (
  SELECT 1 FROM above a JOIN loc u ON u.src = a.up
  WHERE a.src = loc.src AND a.dst = loc.dst AND u.dst || substr(a.src, length(a.up) + 1) = a.dst
)
