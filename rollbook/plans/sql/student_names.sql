-- The names of the registered users who are in the student group.
SELECT role_name FROM $user_names
WHERE role_name IN (SELECT member_name FROM $reaches WHERE granted_name = 'grp_student')
