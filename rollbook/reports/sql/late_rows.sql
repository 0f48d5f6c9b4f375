-- Users' connection lines at or before the mark that were never stored.
WITH lines AS (
    SELECT *, (SELECT max(activity_at_utc) FROM connection_activity) AS mark
    FROM $connection_lines ANTI JOIN connection_activity USING (session_id, activity_type)
)
SELECT session_id, session_line_num, activity_type, user_name, activity_at_utc, file_date,
    (epoch_us(mark) - epoch_us(activity_at_utc)) // 1000000 AS seconds_behind
FROM lines
WHERE activity_at_utc <= mark AND user_name IN $user_names
