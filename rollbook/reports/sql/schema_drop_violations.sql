-- Students' attempts to drop a schema or all that they own.
SELECT statement_id, user_name, started_at_utc, upper(command_tag) AS command_tag,
    bool_or(firing <> 'ddl_command_start') AS went_through
FROM ddl_trigger_event
WHERE upper(command_tag) IN ('DROP SCHEMA', 'DROP OWNED') AND user_name IN $student_names
GROUP BY 1, 2, 3, 4
