-- How many tables and views each student owns.
SELECT user_name, count(*) AS table_count FROM $student_tables GROUP BY user_name
