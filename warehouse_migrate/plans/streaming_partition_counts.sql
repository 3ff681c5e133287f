-- Exact row counts per partition of the transfers table.
WITH t AS (
  SELECT CASE WHEN ds IS NULL OR ds = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE ds END AS ds,
         CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region END AS region
  FROM transfers_raw
)
SELECT 'ledger_src_db' AS db, 'transfers' AS tbl,
       'ds=''' || replace(replace(ds, '\', '\\'), '''', '\''') || ''',region=''' ||
       replace(replace(region, '\', '\\'), '''', '\''') || '''' AS part_spec,
       count(*)::BIGINT AS row_count
FROM t GROUP BY ds, region
