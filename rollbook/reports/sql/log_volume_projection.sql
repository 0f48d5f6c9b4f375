-- Each user's log text per active day and over a year of files.
SELECT coalesce(user_name, '') AS user_name, count(*) AS line_count,
    sum(strlen(concat(message, detail, hint, internal_query, context, query_text)))::BIGINT
        AS total_bytes,
    count(DISTINCT file_date) AS active_days, total_bytes / active_days AS bytes_per_day,
    bytes_per_day * 366 AS projected_bytes
FROM (SELECT DISTINCT * FROM server_log)
GROUP BY 1
