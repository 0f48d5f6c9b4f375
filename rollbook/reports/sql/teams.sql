-- Every team with the number of its users.
SELECT role_name AS team_name, full_name, schema_name, extra_info,
    count(member_name) AS member_count
FROM role_base LEFT JOIN $team_members m ON m.team_name = role_name
WHERE is_team
GROUP BY ALL
