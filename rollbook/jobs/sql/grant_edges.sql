-- The outcome of each request to grant a role.
WITH held AS $reaches
SELECT request_id, folded_role AS member_name, folded_target AS granted_name,
    CASE
        WHEN NOT EXISTS (FROM server_role s WHERE s.role_name = folded_role)
            OR NOT EXISTS (FROM server_role s WHERE s.role_name = folded_target) THEN 'not_defined'
        WHEN folded_role = folded_target OR EXISTS (
            FROM held h WHERE h.member_name = folded_role AND h.granted_name = folded_target
        ) THEN 'already_member'
        WHEN EXISTS (
            FROM held h WHERE h.member_name = folded_target AND h.granted_name = folded_role
        ) THEN 'cycle'
        WHEN request_id > min(request_id) OVER (PARTITION BY folded_role, folded_target)
            THEN 'repeat'
        ELSE 'granted'
    END AS status
FROM $folded_requests
WHERE request_type = 'grant'
