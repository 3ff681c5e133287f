-- Rows whose event date is before their partition date, per partition.
WITH v AS (
  SELECT ds, CASE WHEN region IS NULL OR region = '' THEN '__HIVE_DEFAULT_PARTITION__' ELSE region::VARCHAR END AS region, datediff('day', CAST(event_ts AS DATE), CAST(try_strptime(ds, '%Y-%m-%d') AS DATE)) AS lag
  FROM transfers_raw
  WHERE regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL
)
SELECT ds, region, count(*)::BIGINT AS late_rows, max(lag)::INTEGER AS max_lag_days FROM v WHERE lag > 0 GROUP BY ds, region
