-- The objects that move when all that an owner has in a schema changes hands.
WITH principal AS (
    SELECT schema_name, owner_name, object_id
    FROM catalog_object WHERE kind_code IN ('r', 'S', 'v', 'm', 'c')
    UNION
    SELECT schema_name, own.owner_name, overload.object_id
    FROM catalog_object own JOIN catalog_object overload USING (schema_name, object_name, kind_code)
    WHERE kind_code = 'p'
)
SELECT * FROM principal
UNION
SELECT p.schema_name, p.owner_name, child.object_id
FROM principal p JOIN catalog_object child ON child.parent_id = p.object_id
