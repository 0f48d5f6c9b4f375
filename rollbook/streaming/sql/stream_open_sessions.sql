-- Each user's sessions by state once all rows have arrived.
SELECT user_name, count(connected_at_utc) FILTER (disconnected_at_utc IS NULL) AS open_count,
    count(connected_at_utc) FILTER (disconnected_at_utc IS NOT NULL) AS closed_count,
    count(disconnected_at_utc) FILTER (connected_at_utc IS NULL) AS no_start_count,
    min(connected_at_utc) FILTER (disconnected_at_utc IS NULL) AS oldest_open_utc
FROM $stored_sessions
GROUP BY user_name
