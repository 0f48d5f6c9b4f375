-- How often each client application leaves its connection open.
SELECT coalesce(application, '') AS application_name, count(*) AS session_count,
    count(*) FILTER (is_open) AS stray_count, stray_count / session_count AS stray_share
FROM $logged_sessions
GROUP BY 1
