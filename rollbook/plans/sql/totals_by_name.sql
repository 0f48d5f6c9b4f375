-- Counts and latest actions of every name that has connected or run a DDL statement.
WITH statements AS (
    SELECT user_name, count(*) OVER (PARTITION BY user_name) AS ddl_count,
        ddl_operation, ddl_object, statement_started_at_utc
    FROM ddl_activity
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_name
        ORDER BY statement_started_at_utc DESC, ddl_operation DESC, ddl_object DESC
    )
), connections AS (
    SELECT user_name, count(*) AS connection_count, max(activity_at_utc) AS last_connection_at_utc
    FROM connection_activity WHERE activity_type = 'C' GROUP BY user_name
)
SELECT user_name, coalesce(ddl_count, 0) AS ddl_count, ddl_operation AS last_ddl_operation,
    ddl_object AS last_ddl_object, statement_started_at_utc AS last_ddl_at_utc,
    coalesce(connection_count, 0) AS connection_count, last_connection_at_utc
FROM statements FULL JOIN connections USING (user_name)
