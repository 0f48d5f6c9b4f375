-- Direct team membership once all requests have arrived.
WITH requests AS $folded_requests,
joined AS (
    SELECT team_name, student_name, max(request_id) AS last_request_id
    FROM (
        SELECT granted_name AS team_name, member_name AS student_name, NULL AS request_id
        FROM role_edge
        UNION ALL
        SELECT folded_target, folded_role, request_id
        FROM requests WHERE request_type = 'add_to_team'
    )
    WHERE student_name IN $student_names
        AND team_name IN (SELECT role_name FROM role_base WHERE is_team)
    GROUP BY ALL
)
SELECT * FROM joined
WHERE NOT EXISTS (
    FROM requests
    WHERE folded_target = team_name AND (last_request_id IS NULL OR request_id > last_request_id)
        AND (
            request_type = 'remove_all_from_team'
            OR request_type = 'remove_from_team' AND folded_role = student_name
        )
)
