-- All connections and disconnections in local time.
SELECT user_name, timezone('America/New_York', timezone('UTC', activity_at_utc)) AS activity_at,
    if(activity_type = 'C', 'Connection', 'Disconnection') AS activity_type,
    session_id, application_name
FROM connection_activity
