-- The stored activity rows that break a rule, per table, rule and user.
WITH stored AS (
    SELECT 'connection_activity' AS table_name, user_name, session_id, [
        if(activity_type NOT IN ('C', 'D'), 'bad_type', NULL),
        if(length(application_name) > 63, 'long_application', NULL),
        if(
            session_id <> '00000000.00000000'
                AND count(*) OVER (PARTITION BY session_id, activity_type) > 1,
            'repeated_key', NULL
        )
    ] AS broken
    FROM connection_activity
    UNION ALL
    SELECT 'ddl_activity', user_name, session_id, [
        if(trim(ddl_operation, ' ') = '', 'blank_operation', NULL),
        if(trim(ddl_object, ' ') = '', 'blank_object', NULL)
    ]
    FROM ddl_activity
), checked AS (
    SELECT table_name, unnest(broken || [
        if(user_name NOT IN $user_names, 'unknown_user', NULL),
        if(trim(session_id, ' ') = '' OR length(session_id) > 17, 'bad_session', NULL)
    ]) AS rule_name, user_name
    FROM stored
)
SELECT table_name, rule_name, user_name, count(*) AS row_count
FROM checked
WHERE rule_name IS NOT NULL
GROUP BY ALL
