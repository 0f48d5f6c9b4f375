-- The users who reach each team.
SELECT granted_name AS team_name, member_name
FROM $reaches
WHERE granted_name IN (SELECT role_name FROM role_base WHERE is_team) AND member_name IN $user_names
