-- The most sessions open at once in each hour in which one started.
WITH spans AS (
    SELECT connected_at_utc AS opened, disconnected_at_utc AS closed,
        date_trunc('hour', connected_at_utc) AS hour_utc
    FROM $stored_sessions WHERE disconnected_at_utc > connected_at_utc
), instants AS (
    SELECT hour_utc, opened AS instant, 1 AS starts FROM spans
    UNION ALL
    SELECT DISTINCT hour_utc, hour_utc, 0 FROM spans
)
SELECT hour_utc, sum(starts)::BIGINT AS sessions_started,
    max((SELECT count(*) FROM spans WHERE opened <= instant AND closed > instant)) AS peak_open
FROM instants
GROUP BY hour_utc
