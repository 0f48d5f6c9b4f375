-- The server's flags for every registered or defined role.
SELECT role_name, b.role_name IS NOT NULL AS is_known, s.role_name IS NOT NULL AS is_defined,
    is_superuser IS TRUE AS is_superuser, can_create_role IS TRUE AS can_create_role,
    can_create_db IS TRUE AS can_create_db, can_login IS TRUE AS can_login
FROM role_base b FULL JOIN server_role s USING (role_name)
