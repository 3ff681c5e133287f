-- CREATE DATABASE IF NOT EXISTS per selected database, identifiers backticked when not plain.
SELECT 1::INTEGER AS stage, name AS db, NULL::VARCHAR AS tbl, NULL::VARCHAR AS part_spec,
       'CREATE DATABASE IF NOT EXISTS ' ||
       CASE WHEN regexp_full_match(name, '[a-z_][a-z0-9_]*') AND name NOT IN ('select', 'order', 'date', 'user')
            THEN name ELSE '`' || replace(name, '`', '``') || '`' END || ';' AS statement,
       NULL::VARCHAR AS error
FROM ms_dbs WHERE name LIKE '%src%'
