-- The state of the log file of each of the 366 days that end with the default today.
WITH calendar AS (
    SELECT DATE '2024-11-24' - age::INT AS log_date,
        strftime(log_date, 'postgresql-%m.%d.csv') AS file_name
    FROM range(366) ages(age)
), records AS (
    SELECT file_name, is_valid,
        row_number() OVER (PARTITION BY file_name, is_valid, session_id, session_line_num) AS nth
    FROM $parsed_log_records
), counted AS (
    SELECT log_date, file_name, count(nth) AS record_count,
        count(*) FILTER (NOT is_valid) AS bad_records,
        count(*) FILTER (is_valid AND nth = 2) AS repeated_keys
    FROM calendar LEFT JOIN records USING (file_name)
    GROUP BY ALL
)
SELECT log_date, file_name,
    CASE
        WHEN record_count = 0 THEN 'missing'
        WHEN bad_records > 0 OR repeated_keys > 0 THEN 'failed'
        ELSE 'loaded'
    END AS status,
    record_count, bad_records, repeated_keys,
    CASE status
        WHEN 'missing' THEN file_name || ' is missing or empty'
        WHEN 'failed' THEN format(
            '{} was skipped: {} invalid records, {} repeated lines',
            file_name, bad_records, repeated_keys
        )
    END AS info
FROM counted
