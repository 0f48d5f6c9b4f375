-- Users who never connected or never ran a DDL statement.
SELECT user_name, full_name, connection_count = 0 AS never_connected, ddl_count = 0 AS never_ran_ddl
FROM $users
WHERE connection_count = 0 OR ddl_count = 0
