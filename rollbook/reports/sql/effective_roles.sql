-- The roles whose rights each registered user has.
SELECT * FROM (
    SELECT member_name AS user_name, granted_name AS role_name FROM $reaches
    UNION SELECT role_name, unnest([role_name, 'public']) FROM role_base
    UNION SELECT role_name, 'pg_superuser' FROM server_role WHERE is_superuser
)
WHERE user_name IN $user_names
