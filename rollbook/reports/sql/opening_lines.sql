-- The opening line of each session that is still open at the end of the log.
SELECT DISTINCT l.*, application, last_query_at_utc
FROM $logged_sessions s
JOIN server_log l ON l.session_id = s.session_id AND session_line_num = opening_line
WHERE is_open
