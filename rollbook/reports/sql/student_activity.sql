-- The students' feed.
SELECT * FROM $user_activity WHERE user_name IN $student_names
