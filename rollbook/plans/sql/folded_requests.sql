-- The administration requests with their names folded.
SELECT *,
    if(role_name LIKE '"%"', role_name[2:-2], lower(role_name)) AS folded_role,
    if(target_name LIKE '"%"', target_name[2:-2], lower(target_name)) AS folded_target,
    if(schema_name LIKE '"%"', schema_name[2:-2], lower(schema_name)) AS folded_schema,
    if(object_name LIKE '"%"', object_name[2:-2], lower(object_name)) AS folded_object
FROM admin_request
