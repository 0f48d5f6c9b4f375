-- Each user's connections still open at the end of the log.
SELECT user_name, count(*) AS open_count, max(last_query_at_utc) AS last_query_at_utc
FROM $opening_lines
GROUP BY user_name
