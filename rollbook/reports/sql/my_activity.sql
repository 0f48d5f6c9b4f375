-- The default caller's own feed.
SELECT * EXCLUDE (user_name) FROM $user_activity WHERE user_name = 'labkiosk'
