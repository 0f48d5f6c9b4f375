-- Names with stored connections that could not connect now, and why.
SELECT user_name,
    CASE
        WHEN can_login IS NULL THEN 'no_server_role'
        WHEN NOT can_login THEN 'cannot_login'
        WHEN NOT is_superuser AND user_name NOT IN (
            SELECT member_name FROM $reaches
            WHERE granted_name IN ('grp_student', 'grp_instructor', 'grp_dbmanager')
        ) THEN 'no_group'
    END AS reason,
    connection_count, last_connection_at_utc
FROM (
    SELECT user_name, count(*) AS connection_count, max(activity_at_utc) AS last_connection_at_utc
    FROM connection_activity
    WHERE activity_type = 'C'
    GROUP BY user_name
)
LEFT JOIN server_role ON role_name = user_name
WHERE reason IS NOT NULL
