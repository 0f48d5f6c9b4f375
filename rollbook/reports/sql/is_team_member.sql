-- Whether the student of each team request is in the team.
SELECT DISTINCT student_name, team_name,
    CASE
        WHEN NOT is_student THEN 'not_student'
        WHEN team_schema IS NULL THEN 'not_team'
        ELSE if(is_member, 'member', 'not_member')
    END AS answer
FROM $team_requests
WHERE student_name IS NOT NULL AND team_name IS NOT NULL
