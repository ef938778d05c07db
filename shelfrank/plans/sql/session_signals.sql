-- uses: user_activity, stream_session_signals
SELECT coalesce(COLUMNS(* EXCLUDE (event_count)), 0)
FROM user_activity LEFT JOIN stream_session_signals USING (user_id)
