-- Whether each request's caller may make it.
WITH holds AS (
    SELECT member_name, granted_name FROM $reaches
    UNION SELECT requested_by, requested_by FROM admin_request
), owners AS (
    SELECT request_id, requested_by, unnest([
        folded_target, if(request_type = 'reassign_in_schema', folded_role, c.owner_name)
    ]) AS owner
    FROM $folded_requests LEFT JOIN $reassign_object_owner USING (request_id)
    LEFT JOIN catalog_object c USING (object_id)
    WHERE request_type IN ('reassign_object', 'reassign_in_schema')
)
SELECT request_id, requested_by,
    CASE
        WHEN s.role_name IS NULL THEN 'unknown_caller'
        WHEN NOT can_login THEN 'cannot_login'
        WHEN is_superuser THEN 'allowed'
        WHEN requested_by NOT IN (
            SELECT member_name FROM holds WHERE granted_name IN ('grp_instructor', 'grp_dbmanager')
        ) THEN 'not_staff'
        WHEN request_type = 'grant' AND NOT can_create_role THEN 'cannot_grant'
        WHEN request_id IN (
            SELECT request_id FROM owners o
            WHERE owner IS NOT NULL
                AND NOT EXISTS (FROM holds WHERE member_name = o.requested_by AND granted_name = owner)
        ) THEN 'not_owner'
        ELSE 'allowed'
    END AS status
FROM admin_request LEFT JOIN server_role s ON s.role_name = requested_by
