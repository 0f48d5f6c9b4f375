-- Every stored session with its length and DDL count.
SELECT user_name, session_id, connected_at_utc, disconnected_at_utc,
    CASE
        WHEN connected_at_utc IS NOT NULL AND disconnected_at_utc IS NOT NULL THEN 'closed'
        WHEN disconnected_at_utc IS NULL THEN 'open'
        ELSE 'no_start'
    END AS status,
    CASE WHEN disconnected_at_utc >= connected_at_utc THEN
        (epoch_us(disconnected_at_utc) - epoch_us(connected_at_utc)) // 1000
    END AS duration_ms,
    application_name, (
        SELECT count(*) FROM ddl_activity d
        WHERE d.user_name = s.user_name AND d.session_id = s.session_id
    ) AS ddl_count
FROM $stored_sessions s
