-- The raw log records that cannot be parsed.
SELECT file_name, reason, record_text FROM $parsed_log_records WHERE NOT is_valid
