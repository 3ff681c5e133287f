WITH r AS (
  SELECT tbl_id, row_id, list_transform(key_vals, lambda v: coalesce(v, '')) AS key_vals, amount, note,
         count(*) FILTER (side = 'source') AS s, count(*) FILTER (side = 'target') AS t
  FROM warehouse_rows GROUP BY ALL
)
SELECT tbl_id, row_id,
       CASE WHEN sum(t) = 0 THEN 'missing_in_target' WHEN sum(s) = 0 THEN 'missing_in_source' ELSE 'changed' END AS status
FROM r GROUP BY tbl_id, row_id HAVING bool_or(s <> t)
