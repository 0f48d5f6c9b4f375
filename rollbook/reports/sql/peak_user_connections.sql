-- The most sessions that each user held at once.
WITH spans AS (
    SELECT user_name, connected_at_utc AS opened,
        coalesce(disconnected_at_utc, 'infinity') AS closed
    FROM $stored_sessions WHERE closed > opened
), at_starts AS (
    SELECT user_name, opened, count(*) OVER (PARTITION BY user_name) AS session_count, (
        SELECT count(*) FROM spans o
        WHERE o.user_name = s.user_name AND o.opened <= s.opened AND o.closed > s.opened
    ) AS held
    FROM spans s
)
SELECT user_name, session_count, held AS peak_open, opened AS peak_at_utc
FROM at_starts
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY held DESC, opened) = 1
