-- One import per shipped file, each starting from the mark that the one before left.
WITH RECURSIVE counting AS (
    SELECT * FROM $connection_lines ANTI JOIN connection_activity USING (session_id, activity_type)
    WHERE fault IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id, activity_type ORDER BY file_date, activity_at_utc, session_line_num
    )
), file_days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS run
    FROM server_log GROUP BY file_date
), runs(run, mark_before, mark_utc) AS (
    SELECT 0::BIGINT, NULL::TIMESTAMP, max(activity_at_utc) FROM connection_activity
    UNION ALL
    SELECT d.run, coalesce(mark_utc, '-infinity'), greatest(
        mark_utc, (SELECT max(activity_at_utc) FROM counting c WHERE c.file_date = d.file_date)
    )
    FROM runs JOIN file_days d ON d.run = runs.run + 1
)
SELECT file_date,
    count(*) FILTER (activity_at_utc > mark_before AND activity_type = 'C') AS num_connections,
    count(*) FILTER (activity_at_utc > mark_before AND activity_type = 'D') AS num_disconnections,
    count(*) FILTER (activity_at_utc <= mark_before) AS num_lost, mark_utc
FROM file_days JOIN runs USING (run) LEFT JOIN counting USING (file_date)
GROUP BY file_date, mark_utc
