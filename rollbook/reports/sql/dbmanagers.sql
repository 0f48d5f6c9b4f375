-- The directory of DB managers.
SELECT * EXCLUDE (is_dbmanager, has_group_role) FROM $users WHERE is_dbmanager
