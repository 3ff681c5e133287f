-- DDL dump lines grouped into terminated statements, one per CREATE line.
WITH numbered AS (
  SELECT dump_id, line_no, line,
         sum(CASE WHEN starts_with(line, 'CREATE') THEN 1 ELSE 0 END)
           OVER (PARTITION BY dump_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stmt_no
  FROM ddl_dump
),
last_kept AS (
  SELECT dump_id, stmt_no, max(line_no) FILTER (WHERE NOT regexp_full_match(line, '\s*')) AS last_line
  FROM numbered WHERE stmt_no > 0 GROUP BY dump_id, stmt_no
)
SELECT n.dump_id, n.stmt_no::INTEGER AS stmt_no,
       string_agg(n.line, chr(10) ORDER BY n.line_no) || ';' AS statement
FROM numbered n JOIN last_kept l ON n.dump_id = l.dump_id AND n.stmt_no = l.stmt_no
WHERE n.stmt_no > 0 AND n.line_no <= l.last_line
GROUP BY n.dump_id, n.stmt_no
