-- The directory of instructors.
SELECT * EXCLUDE (is_instructor, has_group_role) FROM $users WHERE is_instructor
