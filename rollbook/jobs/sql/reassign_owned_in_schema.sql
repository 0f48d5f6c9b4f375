-- Every object's owner after the requests to move a role's objects in a schema.
WITH calls AS (
    SELECT request_id, folded_schema AS schema_name, folded_role AS owner_name,
        coalesce(folded_target, requested_by) AS new_owner
    FROM $folded_requests WHERE request_type = 'reassign_in_schema'
), moves AS (
    SELECT object_id, request_id, new_owner
    FROM calls
    ANTI JOIN (FROM catalog_object WHERE kind_code = 'f') USING (schema_name, owner_name)
    JOIN $holdings USING (schema_name, owner_name)
    WHERE new_owner IN (SELECT role_name FROM server_role)
    QUALIFY request_id = min(request_id) OVER (PARTITION BY object_id)
)
SELECT object_id, coalesce(new_owner, owner_name) AS owner_name, request_id
FROM catalog_object LEFT JOIN moves USING (object_id)
