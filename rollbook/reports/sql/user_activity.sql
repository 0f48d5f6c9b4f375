-- Both kinds of activity in one feed.
SELECT *, NULL AS ddl_operation, NULL AS ddl_object FROM $user_connection_activity
UNION ALL
SELECT user_name, statement_started_at, 'DDL Query', session_id, NULL, ddl_operation, ddl_object
FROM $user_ddl_activity
