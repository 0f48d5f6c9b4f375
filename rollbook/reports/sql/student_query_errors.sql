-- How often each student's queries fail.
WITH queries AS (
    SELECT DISTINCT * FROM server_log
    WHERE database_name = 'main' AND user_name IN $student_names
        AND (error_severity = 'ERROR' OR message ^@ 'statement: ')
), usual AS (
    SELECT user_name, sql_state_code AS top_error_code
    FROM queries WHERE error_severity = 'ERROR' AND sql_state_code IS NOT NULL
    GROUP BY user_name, sql_state_code
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, sql_state_code) = 1
)
SELECT user_name, count(*) AS query_count,
    count(*) FILTER (error_severity = 'ERROR') AS error_count,
    count(*) FILTER (error_severity = 'ERROR' AND sql_state_code = '57014') AS cancelled_count,
    error_count / query_count AS error_rate, top_error_code
FROM queries LEFT JOIN usual USING (user_name)
GROUP BY user_name, top_error_code
