-- The connections still open at the end of the log.
SELECT session_id, user_name, process_id, application AS application_name,
    regexp_replace(nullif(connection_from, '[local]'), ':[0-9]+\z', '') AS client_address,
    session_start_time AS connection_start_utc, last_query_at_utc
FROM $opening_lines
