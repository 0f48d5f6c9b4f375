-- The students' feed without names or schemas.
SELECT * EXCLUDE (user_name) REPLACE (regexp_replace(ddl_object, '^[^.]*\.', '') AS ddl_object)
FROM $student_activity
