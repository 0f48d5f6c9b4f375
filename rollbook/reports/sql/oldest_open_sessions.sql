-- Each user's three longest-idle open connections.
SELECT user_name,
    row_number() OVER (PARTITION BY user_name ORDER BY idle_since_utc, session_id)::INT
        AS idle_rank,
    session_id, process_id, idle_since_utc
FROM (SELECT *, coalesce(last_query_at_utc, log_time) AS idle_since_utc FROM $opening_lines)
QUALIFY idle_rank <= 3
