-- The connection activity table once the whole shipped log has arrived.
SELECT user_name, activity_at_utc, activity_type, session_id, application_name
FROM $connection_lines
WHERE fault IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id, activity_type ORDER BY activity_at_utc, session_line_num
)
