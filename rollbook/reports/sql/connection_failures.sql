-- Refused logins per local day and cause.
WITH by_user AS (
    SELECT timezone('America/New_York', timezone('UTC', log_time))::DATE AS log_date,
        MAP {
            '28000': 'bad_role', '28P01': 'wrong_password', '3D000': 'unknown_database',
            '42501': 'no_permission', '53300': 'connection_limit'
        }[sql_state_code] AS cause,
        user_name, count(DISTINCT (session_id, session_line_num)) AS failures
    FROM server_log WHERE error_severity = 'FATAL'
    GROUP BY 1, 2, 3
)
SELECT log_date, cause, sum(failures)::BIGINT AS failure_count, count(user_name) AS user_count,
    first(user_name ORDER BY failures DESC, user_name) FILTER (user_name IS NOT NULL) AS top_user
FROM by_user
WHERE cause IS NOT NULL
GROUP BY ALL
