-- The tables and views that students own.
SELECT DISTINCT owner_name AS user_name, schema_name, object_name AS table_name,
    if(kind_code = 'r', 'TABLE', 'VIEW') AS table_type
FROM catalog_object
WHERE kind_code IN ('r', 'v') AND owner_name IN $student_names
