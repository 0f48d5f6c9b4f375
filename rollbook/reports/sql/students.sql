-- The directory of students.
SELECT * EXCLUDE (is_student, has_group_role) FROM $users WHERE is_student
