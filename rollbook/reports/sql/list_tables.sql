-- The tables and views in each user's own schema.
SELECT role_name AS user_name, schema_name, object_name AS table_name,
    CASE kind_code WHEN 'r' THEN 'BASE TABLE' WHEN 'v' THEN 'VIEW' ELSE 'FOREIGN TABLE' END
        AS table_type
FROM role_base JOIN catalog_object USING (schema_name)
WHERE NOT is_team AND kind_code IN ('r', 'v', 'f')
