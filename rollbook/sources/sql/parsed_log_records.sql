-- Every raw log record split into its fields, with whether it is valid.
WITH split AS (
    SELECT file_name, record_text,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS cells
    FROM log_record
), unquoted AS (
    SELECT *, [
        CASE WHEN c ^@ '"' THEN replace(c[2:-2], '""', '"') WHEN c <> '' THEN c END FOR c IN cells
    ] AS f
    FROM split
), typed AS (
    SELECT *,
        [if(regexp_full_match(v, '[+-]?[0-9]+'), try_cast(v AS BIGINT), NULL) FOR v IN f] AS n,
        [
            if(
                regexp_full_match(
                    v, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})? (EDT|EST|UTC)'
                ),
                try_cast(v[:-5] AS TIMESTAMP)
                    + to_hours(CASE v[-3:] WHEN 'EDT' THEN 4 WHEN 'EST' THEN 5 ELSE 0 END),
                NULL
            )
            FOR v IN [f[1], f[9]]
        ] AS t
    FROM unquoted
)
SELECT file_name, t[1] AS log_time, f[2] AS user_name, f[3] AS database_name,
    try_cast(n[4] AS INT) AS process_id, f[5] AS connection_from, f[6] AS session_id,
    n[7] AS session_line_num, f[8] AS command_tag, t[2] AS session_start_time,
    f[10] AS virtual_transaction_id, n[11] AS transaction_id, f[12] AS error_severity,
    f[13] AS sql_state_code, f[14] AS message, f[15] AS detail, f[16] AS hint,
    f[17] AS internal_query, try_cast(n[18] AS INT) AS internal_query_pos, f[19] AS context,
    f[20] AS query_text, try_cast(n[21] AS INT) AS query_pos, f[22] AS error_location,
    f[23] AS application_name,
    CASE
        WHEN array_to_string(cells, ',') IS DISTINCT FROM record_text THEN 'broken quoting'
        WHEN len(cells) <> 23 THEN 'wrong number of fields'
        WHEN f[1] IS NOT NULL AND log_time IS NULL THEN 'unreadable log_time'
        WHEN f[4] IS NOT NULL AND process_id IS NULL THEN 'unreadable process_id'
        WHEN f[7] IS NOT NULL AND session_line_num IS NULL THEN 'unreadable session_line_num'
        WHEN f[9] IS NOT NULL AND session_start_time IS NULL THEN 'unreadable session_start_time'
        WHEN f[11] IS NOT NULL AND transaction_id IS NULL THEN 'unreadable transaction_id'
        WHEN f[18] IS NOT NULL AND internal_query_pos IS NULL THEN 'unreadable internal_query_pos'
        WHEN f[21] IS NOT NULL AND query_pos IS NULL THEN 'unreadable query_pos'
        WHEN session_id IS NULL THEN 'no session_id'
        WHEN session_line_num IS NULL THEN 'no session_line_num'
    END AS reason,
    reason IS NULL AS is_valid, record_text
FROM typed
