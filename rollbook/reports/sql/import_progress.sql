-- The latest stored connection activity, its local day, and the first day of the next import.
SELECT max(activity_at_utc) AS mark_utc, $day_of_mark AS mark_date,
    greatest(coalesce($day_of_mark, DATE '2024-11-24'), DATE '2023-11-25') AS next_start_date
FROM connection_activity
