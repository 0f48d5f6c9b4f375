-- Each log file's size and whether it is from before the day of the last import.
SELECT file_name, log_date AS file_date, count(*) AS record_count,
    sum(strlen(record_text) + 1)::BIGINT AS size_bytes,
    coalesce(log_date < $day_of_mark, false) AS purgeable
FROM log_record LEFT JOIN (SELECT log_date, file_name FROM $daily_files) USING (file_name)
GROUP BY file_name, log_date
