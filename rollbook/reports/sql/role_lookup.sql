-- What each role name typed in a request stands for.
WITH typed AS (
    SELECT DISTINCT role_name AS typed_name, folded_role AS folded_name
    FROM $folded_requests WHERE role_name IS NOT NULL
)
SELECT typed_name, folded_name, folded_name IN $group_names AS is_group_name,
    role_name IS NOT NULL AS is_known, user_name IS NOT NULL AS is_user,
    is_team IS TRUE AS is_team, is_student IS TRUE AS is_student,
    is_instructor IS TRUE AS is_instructor, is_dbmanager IS TRUE AS is_dbmanager,
    folded_name IN $group_names OR folded_name IN $grouped_names AS has_group_role,
    role_base.schema_name
FROM typed
LEFT JOIN role_base ON role_name = folded_name
LEFT JOIN $users ON user_name = folded_name
