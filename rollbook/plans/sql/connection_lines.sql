-- The shipped log's connections and disconnections, once each, with any rule that they break.
SELECT DISTINCT session_id, session_line_num,
    if(message ^@ 'disconnection', 'D', 'C') AS activity_type,
    user_name, log_time AS activity_at_utc, application_name, file_date,
    CASE
        WHEN user_name IS NULL OR user_name NOT IN $user_names THEN 'unknown_user'
        WHEN trim(session_id, ' ') = '' OR length(session_id) > 17 THEN 'bad_session'
        WHEN length(application_name) > 63 THEN 'long_application'
    END AS fault
FROM server_log
WHERE database_name = 'main' AND (message ^@ 'connection authorized' OR message ^@ 'disconnection')
