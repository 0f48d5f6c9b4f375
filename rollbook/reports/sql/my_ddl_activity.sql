-- The default caller's own DDL statements.
SELECT * EXCLUDE (user_name) FROM $user_ddl_activity WHERE user_name = 'labkiosk'
