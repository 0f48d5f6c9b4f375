-- The outcome of each request to take a group away.
WITH held AS $reaches,
calls AS (
    SELECT request_id, folded_role, coalesce('grp_' || role_kind, '') AS revoked
    FROM $folded_requests WHERE request_type = 'revoke'
)
SELECT request_id, folded_role AS role_name,
    CASE
        WHEN revoked NOT IN $group_names THEN 'bad_group'
        WHEN NOT EXISTS (FROM server_role s WHERE s.role_name = folded_role) THEN 'not_defined'
        WHEN NOT EXISTS (FROM role_base b WHERE b.role_name = folded_role) THEN 'not_known'
        WHEN NOT EXISTS (FROM held WHERE member_name = folded_role AND granted_name = revoked)
            THEN 'not_member'
        WHEN EXISTS (FROM role_edge WHERE member_name = folded_role AND granted_name = revoked)
            AND request_id = min(request_id) OVER (PARTITION BY folded_role, revoked) THEN 'revoked'
        ELSE 'unchanged'
    END AS status
FROM calls
