-- Each catalog object with every object that it needs directly.
SELECT b.object_id AS needing, a.object_id AS needed
FROM catalog_object b JOIN catalog_object a ON a.object_id = b.parent_id
UNION
SELECT b.object_id, a.object_id
FROM (SELECT object_id, unnest(depends_on) AS entry FROM catalog_object) b
JOIN catalog_object a ON a.schema_name = b.entry.schema_name AND a.object_name = b.entry.object_name
WHERE a.kind_code NOT IN ('n', 'p')
UNION
SELECT b.object_id, a.object_id
FROM catalog_object b JOIN catalog_object a USING (schema_name)
WHERE a.kind_code = 'n'
