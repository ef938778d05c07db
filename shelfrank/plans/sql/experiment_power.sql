-- The two constants are the standard normal quantiles at 0.975 and at 0.8.
-- uses: experiment_sessions
SELECT arm, session_count, p AS control_rate,
       CASE WHEN p > 0 AND q <= 1 THEN ceil(pow(
           (1.959963984540054 * sqrt((p + q) * (1 - (p + q) / 2))
            + 0.841621233572914 * sqrt(p * (1 - p) + q * (1 - q))) / (q - p), 2
       ))::BIGINT END AS sessions_needed,
       coalesce(session_count >= sessions_needed, false) AS is_powered
FROM (
    SELECT *, max(cart_sessions / session_count) FILTER (arm = 'control') OVER () AS p,
           p * 1.08 AS q
    FROM experiment_sessions
)
