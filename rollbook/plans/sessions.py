"""Build sessions from stored connection activity or server log lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import first_non_null, is_true, last_non_null
from rollbook.functions.sessions import (
    CONNECT,
    CONNECT_MESSAGE,
    DISCONNECT,
    DISCONNECT_MESSAGE,
    STATEMENT_MESSAGE,
)
from rollbook.functions.times import MILLISECOND, elapsed

# Bucket sessions by line number so that a very long session is spread across tasks to avoid skew.
_LINES_PER_BUCKET = 1024


def sessions_from_activity(connection_activity: DataFrame) -> DataFrame:
    """Return one row per (user_name, session_id), excluding rows with an unknown session ID.

    ``connected_at_utc`` and ``disconnected_at_utc`` are the earliest timestamps of each activity
    type, or null if there is none. ``application_name`` is the maximum non-empty name, since most
    clients only set it after connecting.
    """

    def earliest_timestamp(activity_type: str) -> Column:
        return F.min(
            F.when(F.col("activity_type") == activity_type, F.col("activity_at_utc"))
        )

    return (
        connection_activity.filter(F.col("session_id") != settings.UNKNOWN_SESSION_ID)
        .groupBy("user_name", "session_id")
        .agg(
            earliest_timestamp(CONNECT).alias("connected_at_utc"),
            earliest_timestamp(DISCONNECT).alias("disconnected_at_utc"),
            F.max(F.nullif("application_name", F.lit(""))).alias("application_name"),
        )
    )


def is_open() -> Column:
    """Return whether a stored session has started but not ended."""
    return F.col("connected_at_utc").isNotNull() & F.col("disconnected_at_utc").isNull()


def duration_ms() -> Column:
    """Return the session duration in ms, or null if the timestamps are missing or out of order."""
    start = F.col("connected_at_utc")
    end = F.col("disconnected_at_utc")
    return F.when(end >= start, elapsed(start, end, MILLISECOND))


def open_session_deltas(
    sessions: DataFrame, *keys: str, also_at: Column | None = None
) -> DataFrame:
    """Explode sessions into start and end rows: keys, ``at_utc``, ``change``, ``started`` (1 or 0).

    ``also_at`` adds one more row per session at that timestamp, with a ``change`` of 0.
    """
    timestamp_by_delta = {
        1: F.col("connected_at_utc"),
        -1: F.col("disconnected_at_utc"),
        0: also_at,
    }
    event_structs = (
        F.struct(timestamp.alias("at_utc"), F.lit(delta).alias("change"))
        for delta, timestamp in timestamp_by_delta.items()
        if timestamp is not None
    )
    return (
        sessions.select(*keys, F.inline(F.array(*event_structs)))
        .filter(F.col("at_utc").isNotNull())
        .withColumn("started", (F.col("change") > 0).cast("int"))
    )


def sessions_from_log(server_log: DataFrame) -> DataFrame:
    """Return one row per authorized session in the server log.

    ``opening`` holds the fields of the first authorization line with a user name. Only lines with
    severity LOG open or close a session, since a warning may have the same message prefix.
    """
    message = F.col("message")
    is_log_severity = F.col("error_severity") == "LOG"
    is_connect = is_log_severity & message.startswith(CONNECT_MESSAGE)
    is_disconnect = is_log_severity & message.startswith(DISCONNECT_MESSAGE)
    is_query = message.startswith(STATEMENT_MESSAGE) | F.col("query_text").isNotNull()
    connection_fields = F.struct(
        "user_name", "process_id", "connection_from", "session_start_time", "log_time"
    )
    # The aggregation sorts its input, so drop the large message and query text columns first.
    lines = server_log.select(
        "session_id",
        "session_line_num",
        is_connect.alias("opens"),
        is_disconnect.alias("closes"),
        F.when(is_connect & F.col("user_name").isNotNull(), connection_fields).alias(
            "opening"
        ),
        F.nullif("application_name", F.lit("")).alias("application_name"),
        F.when(is_query, F.col("log_time")).alias("query_at_utc"),
    )
    return (
        lines.groupBy("session_id")
        .agg(
            F.bool_or("opens").alias("was_let_in"),
            is_true(F.bool_or("closes")).alias("is_closed"),
            first_non_null("opening", "session_line_num").alias("opening"),
            last_non_null("application_name", "session_line_num").alias(
                "application_name"
            ),
            F.max("query_at_utc").alias("last_query_at_utc"),
        )
        .filter("was_let_in")
        .drop("was_let_in")
    )


def filter_rejected_logins(server_log: DataFrame, *sql_states: str) -> DataFrame:
    """Return the log lines for logins rejected with one of the given SQLSTATE codes."""
    is_fatal = F.col("error_severity") == "FATAL"
    return server_log.filter(is_fatal & F.col("sql_state_code").isin(*sql_states))


def deduplicate_log_lines(
    server_log: DataFrame, *columns: Column | str, summed_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate log lines, selecting only the line key and ``columns`` before the shuffle.

    ``summed_by`` lists the downstream grouping columns. Lines of a session that share these values
    are co-located, so they compress well in this shuffle and are partially aggregated before the
    next. This is worthwhile when most sessions have several lines.
    """
    lines = server_log.select("session_id", "session_line_num", *columns)
    if not summed_by:
        return lines.distinct()
    partition_keys = ["session_id", *summed_by]
    bucket = F.call_function("div", "session_line_num", F.lit(_LINES_PER_BUCKET))
    bucketed_lines = lines.select(
        *partition_keys, bucket.alias("run"), *lines.drop(*partition_keys).columns
    )
    # The partial and final aggregates of ``distinct`` both follow this shuffle, so halve task size.
    num_partitions = 2 * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        bucketed_lines.repartition(num_partitions, *partition_keys, "run")
        .distinct()
        .select(*lines.columns)
    )
