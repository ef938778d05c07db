-- uses: experiment_sessions
SELECT arm, session_count, bounced_sessions, bounced_sessions / session_count AS bounce_rate,
       bounce_rate - max(bounce_rate) FILTER (arm = 'control') OVER () AS bounce_rise,
       coalesce(bounce_rise > 0.005, false) AS bounce_breach
FROM experiment_sessions
