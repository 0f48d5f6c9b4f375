-- The names of the four groups.
SELECT unnest(['grp_student', 'grp_instructor', 'grp_dbmanager', 'grp_team']) AS group_name
