-- One activity row per firing in which a user changed a named object.
SELECT statement_id, firing, user_name, started_at_utc AS statement_started_at_utc,
    command_tag AS ddl_operation, min(object_identity) AS ddl_object,
    lower(hex(floor(epoch_us(backend_start_utc) / 1e6)::BIGINT) || '.' || hex(process_id))
        AS session_id
FROM ddl_trigger_event
WHERE firing IN ('sql_drop', 'ddl_command_end') AND user_name IN $user_names
    AND trim(command_tag, ' ') <> '' AND trim(object_identity, ' ') <> ''
GROUP BY statement_id, firing, started_at_utc, user_name, backend_start_utc, process_id, command_tag
