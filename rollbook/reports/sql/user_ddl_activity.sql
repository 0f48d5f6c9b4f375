-- All DDL statements in local time.
SELECT user_name,
    timezone('America/New_York', timezone('UTC', statement_started_at_utc)) AS statement_started_at,
    session_id, ddl_operation, ddl_object
FROM ddl_activity
