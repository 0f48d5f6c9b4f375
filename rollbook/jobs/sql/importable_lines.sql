-- The storable connections and disconnections in the daily files that load.
SELECT user_name, log_time AS activity_at_utc,
    if(message ^@ 'disconnection', 'D', 'C') AS activity_type, session_id, application_name,
    session_line_num, file_name, log_date
FROM $parsed_log_records JOIN $daily_files USING (file_name)
WHERE status = 'loaded' AND database_name = 'main' AND user_name IN $user_names
    AND (message ^@ 'connection authorized' OR message ^@ 'disconnection')
    AND trim(session_id, ' ') <> '' AND length(session_id) <= 17
    AND coalesce(length(application_name), 0) <= 63
