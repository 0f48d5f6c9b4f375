-- Each student's totals in local time.
SELECT * FROM $user_activity_summary WHERE user_name IN $student_names
