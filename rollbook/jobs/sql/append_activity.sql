-- The outcome of each shipped connection line that is offered to the activity table.
SELECT session_id, session_line_num, activity_type, user_name, activity_at_utc,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (
            FROM connection_activity a
            WHERE a.session_id = l.session_id AND a.activity_type = l.activity_type
        ) THEN 'already_stored'
        WHEN 1 < row_number() OVER (
            PARTITION BY session_id, activity_type, fault ORDER BY activity_at_utc, session_line_num
        ) THEN 'duplicate'
        ELSE 'accepted'
    END AS status
FROM $connection_lines l
