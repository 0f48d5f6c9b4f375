-- The valid log records in typed columns.
SELECT * EXCLUDE (reason, is_valid, record_text) FROM $parsed_log_records WHERE is_valid
