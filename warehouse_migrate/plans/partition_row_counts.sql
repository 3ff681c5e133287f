-- Exact counts per key combination of the partitioned warehouse tables.
WITH t AS (SELECT CASE WHEN ds IS NULL OR ds = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE ds::VARCHAR END AS ds, CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region::VARCHAR END AS region FROM transfers_raw),
o AS (SELECT CASE WHEN o_orderstatus IS NULL OR o_orderstatus = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE o_orderstatus::VARCHAR END AS s FROM orders),
l AS (SELECT CASE WHEN l_returnflag IS NULL OR l_returnflag = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE l_returnflag::VARCHAR END AS f, CASE WHEN l_linestatus IS NULL OR l_linestatus = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE l_linestatus::VARCHAR END AS st FROM lineitem)
SELECT 'ledger_src_db' AS db, 'transfers' AS tbl,
       'ds=''' || replace(replace(ds, '\', '\\'), '''', '\''') || ''',region=''' || replace(replace(region, '\', '\\'), '''', '\''') || '''' AS part_spec, count(*)::BIGINT AS row_count
FROM t GROUP BY ds, region
UNION ALL
SELECT 'sales_src_db', 'orders', 'o_orderstatus=''' || replace(replace(s, '\', '\\'), '''', '\''') || '''', count(*) FROM o GROUP BY s
UNION ALL
SELECT 'sales_src_db', 'lineitem', 'l_returnflag=''' || replace(replace(f, '\', '\\'), '''', '\''') || ''',l_linestatus=''' || replace(replace(st, '\', '\\'), '''', '\''') || '''', count(*)
FROM l GROUP BY f, st
