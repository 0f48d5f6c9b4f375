"""Column helpers for server log messages and session IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import ColumnOrName, as_column, first_matching_label
from rollbook.functions.names import is_null_or_blank
from rollbook.functions.times import SECOND, since_epoch

CONNECT, DISCONNECT = "C", "D"

# Server log message prefixes.
CONNECT_MESSAGE = "connection authorized"
DISCONNECT_MESSAGE = "disconnection"
STATEMENT_MESSAGE = "statement: "

# SQLSTATE codes for cancelled queries and failed logins.
QUERY_CANCELLED = "57014"
WRONG_PASSWORD = "28P01"
TOO_MANY_CONNECTIONS = "53300"
LOGIN_FAILURE_REASONS = {
    "28000": "bad_role",
    WRONG_PASSWORD: "wrong_password",
    "3D000": "unknown_database",
    "42501": "no_permission",
    TOO_MANY_CONNECTIONS: "connection_limit",
}


def is_connection_message(message: ColumnOrName) -> Column:
    """Check for a connection or disconnection message. Supports Parquet predicate pushdown."""
    message = as_column(message)
    return message.startswith(CONNECT_MESSAGE) | message.startswith(DISCONNECT_MESSAGE)


def parse_activity_type(message: ColumnOrName) -> Column:
    """Return ``C`` for a connection message, ``D`` for a disconnection message, otherwise null."""
    message = as_column(message)
    return first_matching_label(
        {
            CONNECT: message.startswith(CONNECT_MESSAGE),
            DISCONNECT: message.startswith(DISCONNECT_MESSAGE),
        }
    )


def activity_label(activity_type: ColumnOrName) -> Column:
    """Return the display label used in reports for an activity type."""
    return F.when(as_column(activity_type) == CONNECT, "Connection").otherwise(
        "Disconnection"
    )


def build_session_id(started_at_utc: ColumnOrName, process_id: ColumnOrName) -> Column:
    """Build the server's session ID from the start time (epoch seconds) and process ID, in hex."""
    start_hex = F.hex(since_epoch(started_at_utc, SECOND))
    return F.lower(F.concat(start_hex, F.lit("."), F.hex(process_id)))


def is_invalid_session_id(session_id: ColumnOrName) -> Column:
    """Check whether a session ID is null, blank or too long for the activity tables."""
    return is_null_or_blank(session_id) | (
        F.length(session_id) > settings.MAX_SESSION_ID_LENGTH
    )


def client_address(connection_from: ColumnOrName) -> Column:
    """Extract the address from ``address:port``, returning null for local socket connections."""
    endpoint = as_column(connection_from)
    return F.when(endpoint != "[local]", F.regexp_replace(endpoint, r":[0-9]+\z", ""))
