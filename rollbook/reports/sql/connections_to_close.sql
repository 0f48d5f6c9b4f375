-- Students' open connections beyond the most recently used ones that their limit leaves room for.
SELECT * FROM (
    SELECT user_name, session_id, process_id,
        coalesce(last_query_at_utc, log_time) AS idle_since_utc,
        coalesce(connection_limit, 5) AS connection_limit
    FROM $opening_lines LEFT JOIN server_role ON role_name = user_name
)
WHERE user_name IN $student_names AND connection_limit > 0
QUALIFY connection_limit
    <= row_number() OVER (PARTITION BY user_name ORDER BY idle_since_utc DESC, session_id)
