-- Event counts per (day, event type), numbered in typed key order.
SELECT row_number() OVER (ORDER BY ymd ASC NULLS FIRST, event_type ASC NULLS FIRST)::INTEGER AS seq,
       ymd, event_type, row_count
FROM (SELECT CAST(ts AS DATE) AS ymd, event_type, count(*)::BIGINT AS row_count FROM events GROUP BY ALL)
