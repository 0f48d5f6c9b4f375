-- Whether each student has the columns of the default assignment.
WITH expected AS (
    SELECT role_name AS user_name, schema_name,
        unnest(['parcel', 'parcel', 'courier', 'depot']) AS table_name,
        unnest(['id', 'weight', 'label', 'Total Due']) AS column_name
    FROM role_base WHERE role_name IN $student_names
)
SELECT user_name, table_name, column_name, data_type IS NOT NULL AS is_defined
FROM expected LEFT JOIN catalog_column USING (schema_name, table_name, column_name)
