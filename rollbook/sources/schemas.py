"""Explicit schemas for all tables. Schema inference is never used."""

# Fields of a server CSV log record, in file order.
LOG_FIELDS = {
    "log_time": "timestamp_ntz",
    "user_name": "string",
    "database_name": "string",
    "process_id": "int",
    "connection_from": "string",
    "session_id": "string",
    "session_line_num": "bigint",
    "command_tag": "string",
    "session_start_time": "timestamp_ntz",
    "virtual_transaction_id": "string",
    "transaction_id": "bigint",
    "error_severity": "string",
    "sql_state_code": "string",
    "message": "string",
    "detail": "string",
    "hint": "string",
    "internal_query": "string",
    "internal_query_pos": "int",
    "context": "string",
    "query_text": "string",
    "query_pos": "int",
    "error_location": "string",
    "application_name": "string",
}

_SHIPPED_LOG_FIELDS = {**LOG_FIELDS, "process_id": "bigint", "file_date": "date"}

DEPENDENCY_LIST = "array<struct<schema_name: string, object_name: string>>"

# Source tables, each stored as ``<name>.parquet``. In the two activity tables, the columns after
# application_name and session_id record the lineage of ingested rows; they are null, or missing
# from the files, for rows written by other means.
SOURCE_TABLES = {
    "server_log": ", ".join(
        f"{name} {dtype}" for name, dtype in _SHIPPED_LOG_FIELDS.items()
    ),
    "log_record": "record_id bigint, file_name string, record_text string",
    "connection_activity": """
        user_name string, activity_at_utc timestamp_ntz, activity_type string, session_id string,
        application_name string, session_line_num bigint""",
    "ddl_activity": """
        user_name string, statement_started_at_utc timestamp_ntz, ddl_operation string,
        ddl_object string, session_id string, statement_id bigint, firing string,
        backend_start_utc timestamp_ntz""",
    "ddl_trigger_event": """
        statement_id bigint, firing string, started_at_utc timestamp_ntz, user_name string,
        backend_start_utc timestamp_ntz, process_id bigint, command_tag string,
        object_identity string""",
    "role_base": """
        role_name string, full_name string, is_team boolean, schema_name string,
        extra_info string""",
    "server_role": """
        role_name string, is_superuser boolean, can_create_role boolean, can_create_db boolean,
        can_login boolean, connection_limit int""",
    "role_edge": "member_name string, granted_name string",
    "catalog_object": f"""
        object_id bigint, schema_name string, object_name string, kind_code string,
        owner_name string, arg_types string, parent_id bigint, depends_on {DEPENDENCY_LIST}""",
    "catalog_column": """
        schema_name string, table_name string, column_name string, ordinal_position int,
        data_type string, char_len int""",
    "admin_request": """
        request_id bigint, requested_at_utc timestamp_ntz, requested_by string,
        request_type string, role_kind string, role_name string, target_name string,
        full_name string, schema_name string, extra_info string, drop_from_server boolean,
        ok_if_member boolean, disposition string, object_kind string, object_name string,
        arg_types string""",
    "roster": """
        row_id bigint, roster_file string, last_name string, first_name string,
        middle_name string, student_no string, reg_status string, study_level string,
        degree_name string, program_name string, major string, class_year string, credits int,
        email string""",
    "object_grant": "object_id bigint, grantee_name string, privilege string, grantor_name string",
}

# Output tables of batch and streaming jobs. They are empty until first written.
DERIVED_TABLES = {
    "quarantined_log_record": "file_name string, reason string, record_text string",
    "held_log_file": "file_name string, reason string",
    "rejected_connection": """
        session_id string, session_line_num bigint, activity_type string, user_name string,
        activity_at_utc timestamp_ntz, application_name string, status string""",
    "import_summary": """
        run bigint, log_date date, num_connections bigint, num_disconnections bigint,
        has_error boolean, info string""",
    "catch_up_summary": """
        file_date date, num_connections bigint, num_disconnections bigint, num_lost bigint,
        mark_utc timestamp_ntz""",
    "lost_connection": """
        session_id string, session_line_num bigint, activity_type string, user_name string,
        activity_at_utc timestamp_ntz, application_name string, file_date date""",
    "connection_key_violation": "session_id string, activity_type string, row_count bigint",
    "nightly_totals": """
        user_name string, ddl_count bigint, new_ddl_count bigint, last_ddl_at_utc timestamp_ntz,
        connection_count bigint, new_connection_count bigint,
        last_connection_at_utc timestamp_ntz""",
    "running_totals": """
        user_name string, ddl_count bigint, last_ddl_at_utc timestamp_ntz, connection_count bigint,
        last_connection_at_utc timestamp_ntz""",
    "ingested_event_file": "path string, length bigint, modified_at timestamp",
    "stranded_object": "object_id bigint, owner_name string, new_owner string, request_id bigint",
    "refused_leaver": "role_name string, status string",
    "allowed_request": SOURCE_TABLES["admin_request"],
    "applied_request": "request_id bigint, status string",
    "refused_request": SOURCE_TABLES["admin_request"] + ", status string",
    "rejected_roster_row": """
        row_id bigint, roster_file string, user_name string, full_name string, extra_info string,
        status string""",
    "activity_totals": """
        user_name string, ddl_count bigint, last_ddl_operation string, last_ddl_object string,
        last_ddl_at_utc timestamp_ntz, connection_count bigint,
        last_connection_at_utc timestamp_ntz""",
    "tracked_session": """
        user_name string, session_id string, connected_at_utc timestamp_ntz,
        disconnected_at_utc timestamp_ntz""",
    "open_session": "user_name string, session_id string, connected_at_utc timestamp_ntz",
    "session_counts": """
        user_name string, open_count bigint, closed_count bigint, no_start_count bigint,
        oldest_open_utc timestamp_ntz""",
    "login_refusal": """
        session_id string, session_line_num bigint, user_name string,
        window_start_utc timestamp_ntz, window_date date, sql_state_code string""",
    "login_alert": """
        user_name string, window_start_utc timestamp_ntz, password_failures bigint,
        limit_refusals bigint, window_date date""",
    "team_history": """
        team_name string, student_name string, was_member boolean, last_added bigint,
        last_removed bigint""",
    "team_membership": "team_name string, student_name string, last_request_id bigint",
}

TABLES = SOURCE_TABLES | DERIVED_TABLES
