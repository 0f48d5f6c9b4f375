-- Every role that each role holds through one or more grants.
WITH RECURSIVE held(member_name, granted_name) AS (
    SELECT member_name, granted_name FROM role_edge
    UNION
    SELECT held.member_name, e.granted_name
    FROM held JOIN role_edge e ON e.member_name = held.granted_name
)
SELECT * FROM held
