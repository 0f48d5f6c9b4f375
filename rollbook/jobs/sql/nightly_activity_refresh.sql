-- Every user's totals after both loads.
WITH activity AS (
    SELECT *, false AS is_new FROM $activity_events
    UNION ALL
    SELECT user_name, activity_at_utc, false, true
    FROM $imported_connections WHERE activity_type = 'C'
    UNION ALL
    SELECT user_name, statement_started_at_utc, true, true FROM $ingest_ddl_events
)
SELECT role_name AS user_name, count(*) FILTER (is_ddl) AS ddl_count,
    count(*) FILTER (is_ddl AND is_new) AS new_ddl_count,
    max(at_utc) FILTER (is_ddl) AS last_ddl_at_utc,
    count(*) FILTER (NOT is_ddl) AS connection_count,
    count(*) FILTER (NOT is_ddl AND is_new) AS new_connection_count,
    max(at_utc) FILTER (NOT is_ddl) AS last_connection_at_utc
FROM $user_names LEFT JOIN activity ON activity.user_name = role_name
GROUP BY role_name
