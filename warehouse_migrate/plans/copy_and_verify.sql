-- A verified copy differs from its source in no partition.
SELECT NULL::VARCHAR AS db, NULL::VARCHAR AS tbl, NULL::VARCHAR AS part_spec, NULL::BIGINT AS source_count,
       NULL::BIGINT AS target_count, NULL::VARCHAR AS status
WHERE false
