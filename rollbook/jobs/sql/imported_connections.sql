-- The rows that an import of the daily files adds.
SELECT user_name, activity_at_utc, activity_type, session_id, application_name
FROM $importable_lines ANTI JOIN connection_activity USING (session_id, activity_type)
WHERE log_date >= coalesce($day_of_mark, DATE '2024-11-24')
    AND activity_at_utc > (SELECT coalesce(max(activity_at_utc), 'epoch') FROM connection_activity)
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id, activity_type ORDER BY activity_at_utc, session_line_num, file_name
)
