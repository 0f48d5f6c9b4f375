-- The ten-minute windows in which a user was refused at least twice.
SELECT user_name, time_bucket(INTERVAL 10 MINUTE, log_time) AS window_start_utc,
    count(*) FILTER (sql_state_code = '28P01') AS password_failures,
    count(*) FILTER (sql_state_code = '53300') AS limit_refusals
FROM (SELECT DISTINCT * FROM server_log)
WHERE error_severity = 'FATAL' AND user_name IS NOT NULL AND sql_state_code IN ('28P01', '53300')
GROUP BY 1, 2
HAVING count(*) >= 2
