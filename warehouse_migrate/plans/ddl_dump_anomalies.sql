-- DDL dump lines that statement assembly would misread or carry over verbatim.
SELECT dump_id, line_no, issue FROM (
  SELECT dump_id, line_no,
         CASE WHEN starts_with(line, 'CREATE') AND NOT (starts_with(line, 'CREATE TABLE ')
                   OR starts_with(line, 'CREATE EXTERNAL TABLE ') OR starts_with(line, 'CREATE VIEW '))
                THEN 'unexpected_create'
              WHEN ends_with(line, chr(13)) THEN 'carriage_return'
              WHEN regexp_full_match(line, '\s*') THEN 'blank'
         END AS issue
  FROM ddl_dump
) WHERE issue IS NOT NULL
