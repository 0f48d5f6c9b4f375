-- Where the registry disagrees with the server's roles, grants and schemas.
WITH grouped AS $grouped_names,
schema_rows AS (SELECT schema_name, owner_name FROM catalog_object WHERE kind_code = 'n'),
found(role_name, finding) AS (
    SELECT role_name, 'no_server_role' FROM role_base ANTI JOIN server_role USING (role_name)
    UNION
    SELECT role_name, 'cannot_login' FROM role_base JOIN server_role USING (role_name)
    WHERE NOT is_team AND NOT can_login
    UNION
    SELECT role_name, 'no_group' FROM role_base ANTI JOIN grouped ON member_name = role_name
    UNION
    SELECT role_name, 'no_schema' FROM role_base ANTI JOIN schema_rows USING (schema_name)
    UNION
    SELECT role_name, 'foreign_schema_owner' FROM role_base JOIN schema_rows USING (schema_name)
    WHERE owner_name <> role_name
    UNION
    SELECT role_name, 'unregistered_member' FROM server_role ANTI JOIN role_base USING (role_name)
    WHERE can_login AND role_name IN (FROM grouped)
)
SELECT role_name, string_agg(finding, ', ' ORDER BY finding) AS findings FROM found GROUP BY ALL
