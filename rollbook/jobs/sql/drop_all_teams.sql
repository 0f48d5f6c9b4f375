-- The catalog that is left when all teams are dropped with all that needs their objects.
WITH RECURSIVE needs AS MATERIALIZED $object_needs,
lost(object_id) AS (
    SELECT object_id FROM catalog_object JOIN role_base ON role_name = owner_name WHERE is_team
    UNION
    SELECT needing FROM lost JOIN needs ON needed = object_id
)
SELECT object_id, schema_name, object_name, kind_code, owner_name
FROM catalog_object ANTI JOIN lost USING (object_id)
