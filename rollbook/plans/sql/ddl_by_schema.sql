-- The DDL activity with the schema of each object.
SELECT *,
    CASE
        WHEN ddl_object ^@ '"' THEN
            if(split_part(ddl_object, '"', 3) ^@ '.', split_part(ddl_object, '"', 2), NULL)
        WHEN contains(ddl_object, '.') THEN split_part(ddl_object, '.', 1)
    END AS schema_name
FROM ddl_activity
