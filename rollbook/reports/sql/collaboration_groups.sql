-- The connected groups of users and teams.
WITH RECURSIVE members AS $team_members,
links(a, b) AS (
    SELECT team_name, member_name FROM members UNION SELECT member_name, team_name FROM members
), lesser(role_name, other) AS (
    SELECT role_name, role_name FROM role_base
    UNION
    SELECT b, other FROM lesser JOIN links ON a = role_name WHERE other < b
), named AS (
    SELECT role_name, min(other) AS group_name FROM lesser GROUP BY role_name
)
SELECT role_name, is_team, group_name,
    count(*) FILTER (NOT is_team) OVER (PARTITION BY group_name) AS user_count,
    count(*) FILTER (is_team) OVER (PARTITION BY group_name) AS team_count
FROM role_base JOIN named USING (role_name)
