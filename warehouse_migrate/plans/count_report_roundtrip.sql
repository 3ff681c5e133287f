-- Parsed counts read back from per-side reports: the same rows.
WITH keys AS (
  SELECT d.name AS db, t.tbl_name AS tbl, list(k.pkey_name ORDER BY k.integer_idx) AS keys
  FROM ms_tbls t JOIN ms_dbs d ON t.db_id = d.db_id JOIN ms_partition_keys k ON k.tbl_id = t.tbl_id
  GROUP BY t.tbl_id, d.name, t.tbl_name
),
lines AS (
  SELECT side, string_split(line, chr(9)) AS f FROM count_lines
  WHERE ends_with(file_name, 'count_part.txt') OR ends_with(file_name, 'count_non_part.txt')
),
fields AS (
  SELECT side, f[1] AS db, f[2] AS tbl, f[len(f)] AS cnt, f[3:len(f) - 1] AS vals, len(f) AS n FROM lines
),
matched AS (
  SELECT p.*, coalesce(k.keys, []::VARCHAR[]) AS keys
  FROM fields p LEFT JOIN keys k
    ON k.db = CASE WHEN p.side = 'target' THEN replace(p.db, '_dst_', '_src_') ELSE p.db END AND k.tbl = p.tbl
  WHERE p.n >= 3 AND regexp_full_match(p.cnt, '[0-9]+')
),
parsed AS (
  SELECT side, db, tbl,
         CASE WHEN len(keys) = 0 THEN NULL ELSE array_to_string(list_transform(range(1, len(keys) + 1), lambda i:
           keys[i] || '=''' || replace(replace(CASE WHEN vals[i] = 'NULL' THEN '__HIVE_DEFAULT_PARTITION__' ELSE vals[i] END,
                                                '\', '\\'), '''', '\''') || ''''), ',') END AS part_spec,
         max(cnt::BIGINT) AS row_count
  FROM matched WHERE len(vals) = len(keys)
  GROUP BY side, db, tbl, part_spec
)
SELECT side, db, tbl, part_spec, row_count FROM parsed
