-- What the end of term does to each student.
WITH RECURSIVE leavers AS (
    SELECT role_name, schema_name, role_name IN (SELECT role_name FROM server_role) AS is_defined
    FROM role_base WHERE role_name IN $student_names
), revoked AS (
    SELECT * FROM role_edge
    WHERE granted_name = 'grp_student'
        AND member_name IN (SELECT role_name FROM leavers WHERE is_defined)
), remaining AS (
    SELECT * FROM role_edge EXCEPT SELECT * FROM revoked
), grouped(holder) AS (
    SELECT member_name FROM remaining WHERE granted_name IN $group_names
    UNION
    SELECT member_name FROM remaining JOIN grouped ON granted_name = holder
)
SELECT role_name AS user_name, schema_name,
    role_name IN (SELECT member_name FROM revoked) AS grant_revoked,
    (SELECT count(*) FROM catalog_object WHERE owner_name = role_name AND is_defined)
        AS objects_moved,
    role_name IN (FROM grouped) AS still_in_group
FROM leavers
