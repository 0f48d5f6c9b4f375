-- Every registered user with their groups and activity totals.
WITH held AS $reaches
SELECT role_name AS user_name, full_name, schema_name, extra_info,
    role_name IN (SELECT member_name FROM held WHERE granted_name = 'grp_instructor')
        AS is_instructor,
    role_name IN (SELECT member_name FROM held WHERE granted_name = 'grp_student') AS is_student,
    role_name IN (SELECT member_name FROM held WHERE granted_name = 'grp_dbmanager')
        AS is_dbmanager,
    role_name IN (
        SELECT member_name FROM held
        WHERE granted_name IN ('grp_instructor', 'grp_student', 'grp_dbmanager')
    ) AS has_group_role,
    coalesce(ddl_count, 0) AS ddl_count, last_ddl_operation, last_ddl_object, last_ddl_at_utc,
    coalesce(connection_count, 0) AS connection_count, last_connection_at_utc
FROM role_base LEFT JOIN $totals_by_name totals ON totals.user_name = role_name
WHERE NOT is_team
