-- The sessions of the server log that were let in.
SELECT session_id,
    count(*) FILTER (error_severity = 'LOG' AND message ^@ 'disconnection') = 0 AS is_open,
    min(session_line_num) FILTER (
        error_severity = 'LOG' AND message ^@ 'connection authorized' AND user_name IS NOT NULL
    ) AS opening_line,
    last(application_name ORDER BY session_line_num) FILTER (application_name <> '') AS application,
    max(log_time) FILTER (message ^@ 'statement: ' OR query_text IS NOT NULL) AS last_query_at_utc
FROM server_log
GROUP BY session_id
HAVING count(*) FILTER (error_severity = 'LOG' AND message ^@ 'connection authorized') > 0
