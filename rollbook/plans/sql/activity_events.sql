-- Connections and DDL statements as one series.
SELECT user_name, activity_at_utc AS at_utc, false AS is_ddl
FROM connection_activity WHERE activity_type = 'C'
UNION ALL
SELECT user_name, statement_started_at_utc, true FROM ddl_activity
