-- Partition pairs sharing a folder, or one inside the other's folder.
WITH l AS (
  SELECT p.part_id, s.location,
         CASE WHEN ends_with(s.location, '/') THEN s.location[1:len(s.location) - 1] ELSE s.location END AS folder
  FROM ms_partitions p JOIN ms_sds s ON s.sd_id = p.sd_id WHERE s.location IS NOT NULL
)
SELECT a.part_id, b.part_id AS other_part_id, 'same' AS relation, a.location, b.location AS other_location
FROM l a JOIN l b ON a.folder = b.folder AND a.part_id < b.part_id
UNION ALL
SELECT a.part_id, b.part_id, 'inside', a.location, b.location
FROM l a JOIN l b ON starts_with(a.folder, b.folder || '/') AND a.part_id <> b.part_id
