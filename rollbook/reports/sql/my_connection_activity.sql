-- The default caller's own connections and disconnections.
SELECT * EXCLUDE (user_name) FROM $user_connection_activity WHERE user_name = 'labkiosk'
