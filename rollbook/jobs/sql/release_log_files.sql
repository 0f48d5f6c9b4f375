-- What is rescued from each log file, and whether the file can then go.
WITH records AS MATERIALIZED $parsed_log_records,
files AS (
    SELECT file_name, size_bytes,
        CASE
            WHEN NOT purgeable THEN 'kept'
            WHEN status <> 'loaded' OR file_name IN (
                SELECT file_name FROM records
                WHERE log_time > (SELECT max(activity_at_utc) FROM connection_activity)
            ) THEN 'held'
            ELSE 'released'
        END AS action
    FROM $purgeable_logs LEFT JOIN $daily_files USING (file_name)
), rescued AS (
    SELECT file_name, activity_type
    FROM $importable_lines JOIN files USING (file_name)
    ANTI JOIN (SELECT session_id, activity_type FROM connection_activity)
        USING (session_id, activity_type)
    WHERE action = 'released' AND activity_at_utc > 'epoch'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id, activity_type ORDER BY activity_at_utc, session_line_num, file_name
    )
)
SELECT file_name, action,
    count(*) FILTER (activity_type = 'C') AS rescued_connections,
    count(*) FILTER (activity_type = 'D') AS rescued_disconnections,
    if(action = 'released', size_bytes, 0) AS bytes_released
FROM files LEFT JOIN rescued USING (file_name)
GROUP BY ALL
