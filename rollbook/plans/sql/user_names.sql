-- The names of the registered users.
SELECT role_name FROM role_base WHERE NOT is_team
