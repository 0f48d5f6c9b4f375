-- Each student's totals without name or schema.
SELECT * EXCLUDE (user_name)
    REPLACE (regexp_replace(last_ddl_object, '^[^.]*\.', '') AS last_ddl_object)
FROM $student_activity_summary
