-- The registry after the edits.
SELECT b.role_name,
    coalesce(arg_max(e.full_name, request_id), b.full_name) AS full_name, is_team, b.schema_name,
    coalesce(arg_max(e.extra_info, request_id), b.extra_info) AS extra_info,
    count(request_id) AS edits_applied
FROM role_base b
LEFT JOIN $folded_requests e
    ON request_type = 'edit' AND folded_role = b.role_name AND e.schema_name IS NULL
    AND (is_team OR e.full_name IS NULL OR trim(e.full_name, ' ') <> '')
GROUP BY b.role_name, b.full_name, is_team, b.schema_name, b.extra_info
