-- Exact whole-table counts of the partitionless warehouse tables.
SELECT 'sales_src_db' AS db, 'customer' AS tbl, NULL::VARCHAR AS part_spec, count(*)::BIGINT AS row_count FROM customer
UNION ALL SELECT 'sales_src_db', 'supplier', NULL, count(*) FROM supplier
UNION ALL SELECT 'sales_src_db', 'nation', NULL, count(*) FROM nation
UNION ALL SELECT 'other', 'region', NULL, count(*) FROM region
UNION ALL SELECT 'corpus_src_db', 'embeddings', NULL, count(*) FROM embeddings
UNION ALL SELECT 'ledger_src_db', 'transfers_all', NULL, count(*) FROM transfers_raw
