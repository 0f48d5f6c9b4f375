-- What an import adds per local day, and which files it cannot load.
SELECT log_date, count(*) FILTER (activity_type = 'C') AS num_connections,
    count(*) FILTER (activity_type = 'D') AS num_disconnections,
    status <> 'loaded' AS has_error, info
FROM $daily_files
LEFT JOIN $imported_connections
    ON timezone('America/New_York', timezone('UTC', activity_at_utc))::DATE = log_date
WHERE log_date >= coalesce($day_of_mark, DATE '2024-11-24')
GROUP BY ALL
