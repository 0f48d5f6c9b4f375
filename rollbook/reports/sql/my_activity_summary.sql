-- The default caller's own totals.
SELECT * EXCLUDE (user_name) FROM $user_activity_summary WHERE user_name = 'labkiosk'
