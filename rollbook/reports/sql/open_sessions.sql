-- The sessions that were open at the default moment.
SELECT user_name, session_id, connected_at_utc,
    (epoch_us(moment) - epoch_us(connected_at_utc)) // 1000000 AS open_seconds,
    disconnected_at_utc IS NOT NULL AS closed_later
FROM (SELECT *, TIMESTAMP '2024-10-24 19:00:00' AS moment FROM $stored_sessions)
WHERE connected_at_utc <= moment AND (disconnected_at_utc IS NULL OR disconnected_at_utc > moment)
