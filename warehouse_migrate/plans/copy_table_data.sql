-- The transfers rows as a partitioned copy returns them: empty key values read back as null.
SELECT transfer_id, account_id, amount, currency, memo, tags, detail, event_ts, NULLIF(ds, '') AS ds, NULLIF(region, '') AS region
FROM transfers_raw
