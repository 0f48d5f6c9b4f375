-- Each user's totals in local time.
SELECT user_name, ddl_count, last_ddl_operation, last_ddl_object,
    timezone('America/New_York', timezone('UTC', last_ddl_at_utc)) AS last_ddl_at,
    connection_count,
    timezone('America/New_York', timezone('UTC', last_connection_at_utc)) AS last_connection_at
FROM $users
