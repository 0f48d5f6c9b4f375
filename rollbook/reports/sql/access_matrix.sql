-- Who may read or fully use each schema.
WITH rights(grantee, schema_name, is_full) AS (
    SELECT role_name, schema_name, true FROM role_base
    UNION ALL
    SELECT member_name, schema_name, true FROM $team_members JOIN role_base ON role_name = team_name
    UNION ALL
    SELECT 'grp_instructor', schema_name, false
    FROM role_base WHERE is_team OR role_name IN $student_names
    UNION ALL
    SELECT user_name, 'public', is_instructor FROM $users
)
SELECT grantee, schema_name, if(bool_or(is_full), 'all', 'read') AS access_level
FROM rights
GROUP BY ALL
