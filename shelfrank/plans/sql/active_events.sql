-- The events of plausible users, each with the time cutoff.
-- uses: distinct_events
WITH active AS (
    SELECT * FROM distinct_events QUALIFY count(*) OVER (PARTITION BY user_id) BETWEEN 2 AND 500
)
SELECT *, (
    SELECT timestamp_ms FROM active
    QUALIFY row_number() OVER (ORDER BY timestamp_ms) - 1 = floor(count(*) OVER () * 0.85::DOUBLE)
) AS cutoff_ms
FROM active
