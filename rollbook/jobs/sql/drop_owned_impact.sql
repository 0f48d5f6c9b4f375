-- All that dropping each role's objects would destroy.
WITH RECURSIVE needs AS MATERIALIZED $object_needs,
lost(role_name, object_id, visited) AS (
    SELECT owner_name, object_id, [object_id] FROM catalog_object
    WHERE owner_name IN (SELECT role_name FROM $drop_roles WHERE disposition IN ('drop', 'drop_c'))
    UNION
    SELECT role_name, needing, list_append(visited, needing)
    FROM lost JOIN needs ON needed = lost.object_id JOIN catalog_object c ON c.object_id = needing
    WHERE NOT list_contains(visited, needing) AND c.owner_name <> role_name
)
SELECT role_name, object_id, owner_name, (min(len(visited)) - 1)::INT AS depth
FROM lost JOIN catalog_object USING (object_id)
GROUP BY ALL
