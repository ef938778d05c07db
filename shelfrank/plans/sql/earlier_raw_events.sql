-- The uncleaned events before the time cutoff.
SELECT *
FROM shop_events
WHERE timestamp_ms < (
    SELECT timestamp_ms FROM shop_events WHERE timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY timestamp_ms) - 1 = floor(count(*) OVER () * 0.85::DOUBLE)
)
