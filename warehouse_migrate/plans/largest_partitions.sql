-- The 20 largest partitions of the transfers table.
SELECT row_number() OVER (ORDER BY row_count DESC, ds, region)::INTEGER AS rank, ds, region, row_count
FROM (SELECT CASE WHEN ds IS NULL OR ds = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE ds::VARCHAR END AS ds, CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region::VARCHAR END AS region, count(*)::BIGINT AS row_count FROM transfers_raw GROUP BY ALL)
QUALIFY rank <= 20
