-- Students' sittings, split by pauses of more than half an hour.
WITH instants AS (
    SELECT user_name, at_utc, count(*) FILTER (NOT is_ddl) AS connections,
        count(*) FILTER (is_ddl) AS statements,
        lag(at_utc) OVER (PARTITION BY user_name ORDER BY at_utc) AS previous
    FROM $activity_events
    WHERE user_name IN $student_names
    GROUP BY user_name, at_utc
), numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR at_utc > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_name ORDER BY at_utc) AS visit_no
    FROM instants
)
SELECT user_name, visit_no, min(at_utc) AS started_at_utc, max(at_utc) AS ended_at_utc,
    sum(connections)::BIGINT AS connection_count, sum(statements)::BIGINT AS ddl_count
FROM numbered
GROUP BY ALL
