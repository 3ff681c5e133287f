-- Kept views whose text holds '_src_' outside the backticked `db`.`tbl` names they reference.
WITH v AS (
  SELECT t.tbl_id, d.name AS db, t.tbl_name AS tbl, coalesce(t.view_expanded_text, '') AS txt
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id
  WHERE d.name LIKE '%src%' AND t.tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW')
),
c AS (
  SELECT tbl_id, db, tbl,
         ((length(txt) - length(replace(txt, '_src_', ''))) // 5)::BIGINT AS hits,
         coalesce(list_sum(list_transform(regexp_extract_all(txt, '`([^`]*)`\.`([^`]*)`', 0),
                                          lambda r: (length(r) - length(replace(r, '_src_', ''))) // 5)), 0)::BIGINT
           AS hits_in_references
  FROM v
)
SELECT tbl_id, db, tbl, hits, hits_in_references FROM c WHERE hits > hits_in_references
