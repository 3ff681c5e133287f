-- Repeated rows per partition of the transfers table.
WITH r AS (SELECT *, count(*) AS n FROM transfers_raw GROUP BY ALL HAVING count(*) > 1)
SELECT CASE WHEN ds IS NULL OR ds = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE ds::VARCHAR END AS ds, CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region::VARCHAR END AS region, count(*)::BIGINT AS repeated_rows, sum(n - 1)::BIGINT AS extra_copies
FROM r GROUP BY 1, 2
