-- Students whose open sessions have reached their limit.
WITH held AS (
    SELECT user_name, count(*) AS open_count, coalesce(connection_limit, 5) AS connection_limit,
        min(connected_at_utc) AS oldest_open_utc
    FROM $stored_sessions LEFT JOIN server_role ON role_name = user_name
    WHERE connected_at_utc IS NOT NULL AND disconnected_at_utc IS NULL
        AND user_name IN $student_names
    GROUP BY 1, 3
)
SELECT * FROM held WHERE connection_limit >= 0 AND open_count >= connection_limit
