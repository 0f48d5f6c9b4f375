-- The sessions of the connection activity table.
SELECT user_name, session_id,
    min(activity_at_utc) FILTER (activity_type = 'C') AS connected_at_utc,
    min(activity_at_utc) FILTER (activity_type = 'D') AS disconnected_at_utc,
    max(application_name) FILTER (application_name <> '') AS application_name
FROM connection_activity
WHERE session_id <> '00000000.00000000'
GROUP BY user_name, session_id
