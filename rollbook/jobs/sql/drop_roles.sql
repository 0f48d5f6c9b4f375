-- The outcome of each request to drop a role.
WITH RECURSIVE typed AS (
    SELECT *, trim(target_name, ' ') AS heir,
        ifnull(replace(lower(trim(disposition, ' ')), '-', '_'), 'assign') AS choice
    FROM $folded_requests WHERE request_type = 'drop'
), calls AS (
    SELECT *, CASE WHEN choice IN ('assign', 'xfer') THEN
        coalesce(if(heir LIKE '"%"', heir[2:-2], lower(heir)), requested_by)
    END AS new_owner
    FROM typed
), kept(request_id, dropped, revoked, node, is_held) AS (
    SELECT request_id, folded_role, 'grp_' || role_kind, folded_role, false
    FROM calls WHERE NOT ok_if_member
    UNION
    SELECT request_id, dropped, revoked, granted_name, true
    FROM kept JOIN role_edge ON member_name = node
    WHERE member_name <> dropped OR granted_name IS DISTINCT FROM revoked
), alone AS (
    SELECT *,
        CASE
            WHEN NOT EXISTS (FROM role_base b WHERE b.role_name = folded_role) THEN 'not_known'
            WHEN folded_role NOT IN (SELECT role_name FROM server_role) THEN 'unrecorded'
            WHEN request_id IN (SELECT request_id FROM kept WHERE is_held AND node IN $group_names)
                THEN 'still_member'
            WHEN choice NOT IN ('as_is', 'drop', 'drop_c', 'assign', 'xfer') THEN 'bad_disposition'
            WHEN choice IN ('as_is', 'drop') AND drop_from_server THEN 'needs_server_role'
            WHEN new_owner IN $group_names OR new_owner = 'app_admin'
                OR new_owner NOT IN (SELECT role_name FROM server_role) THEN 'bad_owner'
            WHEN choice = 'drop' AND folded_role IN (
                SELECT a.owner_name
                FROM $object_needs JOIN catalog_object a ON a.object_id = needed
                JOIN catalog_object b ON b.object_id = needing
                WHERE a.owner_name <> b.owner_name
            ) THEN 'has_dependents'
            ELSE 'dropped'
        END AS outcome
    FROM calls
)
SELECT request_id, folded_role AS role_name, choice AS disposition, new_owner, if(
    request_id > min(request_id) FILTER (outcome IN ('dropped', 'unrecorded'))
        OVER (PARTITION BY folded_role),
    'not_known', outcome
) AS status
FROM alone
