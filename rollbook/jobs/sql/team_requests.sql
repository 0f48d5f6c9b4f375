-- The requests to join or leave a team, with how student and team stand to each other.
WITH held AS $reaches
SELECT request_id, request_type, folded_role AS student_name, folded_target AS team_name,
    coalesce(folded_role IN $student_names, false) AS is_student, team.schema_name AS team_schema,
    EXISTS (FROM held WHERE member_name = folded_role AND granted_name = folded_target)
        AS is_member,
    EXISTS (FROM role_edge WHERE member_name = folded_role AND granted_name = folded_target)
        AS is_direct,
    request_id > min(request_id) OVER (PARTITION BY request_type, folded_role, folded_target)
        AS is_repeat
FROM $folded_requests LEFT JOIN role_base team ON team.role_name = folded_target AND is_team
WHERE request_type IN ('add_to_team', 'remove_from_team')
