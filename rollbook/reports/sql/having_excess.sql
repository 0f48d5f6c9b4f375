-- Local days on which a user did more than allowed.
SELECT user_name, timezone('America/New_York', timezone('UTC', at_utc))::DATE AS activity_date,
    count(*) FILTER (NOT is_ddl) AS connection_count, count(*) FILTER (is_ddl) AS ddl_count
FROM $activity_events
GROUP BY 1, 2
HAVING connection_count > 5 OR ddl_count > 10
