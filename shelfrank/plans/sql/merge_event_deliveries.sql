-- uses: ingest_event_csv
SELECT *
FROM (
    SELECT visitorid, itemid, timestamp_ms, event, transactionid, 'log' AS origin, seq AS source_id
    FROM shop_events
    UNION ALL
    SELECT visitorid, itemid, timestamp_ms, event, transactionid, 'delivery', line_id
    FROM ingest_event_csv
)
WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND timestamp_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visitorid, itemid, timestamp_ms ORDER BY origin = 'delivery', source_id) = 1
