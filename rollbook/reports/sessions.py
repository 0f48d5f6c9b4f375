"""Reports on current and past sessions, for tuning limits and choosing connections to close."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import first_matching_label, is_true, coalesce_zero
from rollbook.functions.names import matches_name_filter
from rollbook.functions.sessions import client_address
from rollbook.functions.times import (
    EPOCH,
    SECOND,
    elapsed,
    start_of_hour,
    timestamp_literal,
)
from rollbook.operators.joins import semi_join
from rollbook.operators.ordered import with_preceding_count, find_running_total_peaks
from rollbook.plans.sessions import (
    duration_ms,
    is_open,
    sessions_from_log,
    open_session_deltas,
    sessions_from_activity,
)
from rollbook.reports.common import filter_to_students
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair stored connections with their disconnections and add each session's DDL count."""
    warehouse = Warehouse(spark, data_dir)
    join_keys = ["user_name", "session_id"]
    ddl_counts = warehouse.read("ddl_activity").groupBy(*join_keys).count()
    start = F.col("connected_at_utc")
    end = F.col("disconnected_at_utc")
    status = first_matching_label(
        {"open": end.isNull(), "no_start": start.isNull()}, "closed"
    )
    return (
        _read_sessions(warehouse)
        .join(ddl_counts, join_keys, "left")
        .select(
            *join_keys,
            start,
            end,
            status.alias("status"),
            duration_ms().alias("duration_ms"),
            "application_name",
            coalesce_zero("count").alias("ddl_count"),
        )
    )


def open_sessions(
    spark: SparkSession, data_dir: str, *, at_utc: datetime | None = None
) -> DataFrame:
    """List the sessions open as of ``at_utc`` (default: now) and how long each had been open."""
    as_of = timestamp_literal(at_utc or datetime.now(UTC))
    start = F.col("connected_at_utc")
    end = F.col("disconnected_at_utc")
    sessions = _read_sessions(Warehouse(spark, data_dir))
    return sessions.filter((start <= as_of) & ~is_true(end <= as_of)).select(
        "user_name",
        "session_id",
        start,
        elapsed(start, as_of, SECOND).alias("open_seconds"),
        end.isNotNull().alias("closed_later"),
    )


def over_connection_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who cannot log in because they have reached their connection limit."""
    warehouse = Warehouse(spark, data_dir)
    open_counts = (
        _read_sessions(warehouse)
        .filter(is_open())
        .groupBy("user_name")
        .agg(
            F.count("*").alias("open_count"),
            F.min("connected_at_utc").alias("oldest_open_utc"),
        )
    )
    return (
        _with_student_connection_limit(warehouse, open_counts)
        .filter(F.col("connection_limit").between(0, F.col("open_count")))
        .select("user_name", "open_count", "connection_limit", "oldest_open_utc")
    )


def peak_user_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak number of concurrent sessions, for tuning the connection limit."""
    start = F.col("connected_at_utc")
    end = F.col("disconnected_at_utc")
    sessions = _read_sessions(Warehouse(spark, data_dir)).filter(
        is_open() | (end > start)
    )
    deltas = open_session_deltas(sessions, "user_name")
    peaks = find_running_total_peaks(
        deltas, ["user_name"], "at_utc", totals=["started"]
    )
    return peaks.selectExpr(
        "user_name",
        "started AS session_count",
        "peak AS peak_open",
        "peak_at AS peak_at_utc",
    )


def server_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions for each UTC hour in which a session started.

    Sessions with no logged disconnection are excluded, since they would accumulate indefinitely.
    """
    start = F.col("connected_at_utc")
    end = F.col("disconnected_at_utc")
    sessions = _read_sessions(Warehouse(spark, data_dir)).filter(end > start)
    # The count carried into an hour can be its peak, so also sample at the start of the hour.
    deltas = open_session_deltas(sessions, also_at=start_of_hour(start))
    # Sum deltas per timestamp so sessions ending at that instant are subtracted before sampling.
    net_deltas = deltas.groupBy("at_utc").agg(
        *(F.sum(c).alias(c) for c in ("change", "started"))
    )
    peaks = find_running_total_peaks(
        net_deltas, [], "at_utc", start_of_hour("at_utc"), totals=["started"]
    )
    return peaks.filter(F.col("started") > 0).selectExpr(
        "period AS hour_utc", "started AS sessions_started", "peak AS peak_open"
    )


def list_user_connections(
    spark: SparkSession, data_dir: str, *, user: str | None = None
) -> DataFrame:
    """List the connections that are still open at the end of the server log.

    ``user`` is normalized before matching; None selects all users. The process ID is included
    because it is needed to close a connection.
    """
    return _read_open_sessions(Warehouse(spark, data_dir), user).select(
        "session_id",
        "user_name",
        "process_id",
        "application_name",
        client_address("connection_from").alias("client_address"),
        F.col("session_start_time").alias("connection_start_utc"),
        "last_query_at_utc",
    )


def connections_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's connections that are still open at the end of the server log."""
    return (
        list_user_connections(spark, data_dir)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("open_count"),
            F.max("last_query_at_utc").alias("last_query_at_utc"),
        )
    )


def oldest_open_sessions(
    spark: SparkSession, data_dir: str, *, per_user: int = 3
) -> DataFrame:
    """Return each user's longest-idle open connections, which should be closed first."""
    # Spark pushes the rank limit down, so each task shuffles only its top rows for this window.
    idle_window = Window.partitionBy("user_name").orderBy(
        "idle_since_utc", "session_id"
    )
    return (
        _read_open_sessions(Warehouse(spark, data_dir))
        .withColumn("idle_rank", F.row_number().over(idle_window))
        .filter(F.col("idle_rank") <= per_user)
        .select("user_name", "idle_rank", "session_id", "process_id", "idle_since_utc")
    )


def connections_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fewest connections to close so that students at their limit can log in again.

    Each student keeps their ``connection_limit - 1`` most recently used connections.
    """
    warehouse = Warehouse(spark, data_dir)
    columns = (
        "user_name",
        "session_id",
        "process_id",
        "idle_since_utc",
        "connection_limit",
    )
    limit = F.col("connection_limit")
    recency_key = F.struct(
        (timestamp_literal(EPOCH) - F.col("idle_since_utc")).alias("age"), "session_id"
    )
    sessions = _with_student_connection_limit(
        warehouse, _read_open_sessions(warehouse)
    ).filter(limit > 0)
    sessions = sessions.select(*columns, recency_key.alias("recency"))
    ranked_sessions = with_preceding_count(sessions, ["user_name"], "recency", "newer")
    return ranked_sessions.filter(F.col("newer") >= limit - 1).select(*columns)


def stray_sessions_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of sessions left open by each client application."""
    return (
        sessions_from_log(Warehouse(spark, data_dir).read("server_log"))
        .groupBy(F.coalesce("application_name", F.lit("")).alias("application_name"))
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(~F.col("is_closed")).alias("stray_count"),
        )
        .withColumn("stray_share", F.col("stray_count") / F.col("session_count"))
    )


def _read_sessions(warehouse: Warehouse) -> DataFrame:
    return sessions_from_activity(warehouse.read("connection_activity"))


def _read_open_sessions(warehouse: Warehouse, user: str | None = None) -> DataFrame:
    server_log = warehouse.read("server_log")
    user_filter = matches_name_filter("user_name", user)
    if user is not None:
        server_log = semi_join(
            server_log,
            materialize(server_log.filter(user_filter).select("session_id").distinct()),
        )
    sessions = sessions_from_log(server_log)
    unclosed_sessions = sessions.filter(
        ~F.col("is_closed") & F.col("opening").isNotNull()
    )
    idle_since = F.coalesce("last_query_at_utc", "opening.log_time").alias(
        "idle_since_utc"
    )
    return unclosed_sessions.select("*", "opening.*", idle_since).filter(user_filter)


def _with_student_connection_limit(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter to student rows and add each student's ``connection_limit``."""
    limits = warehouse.read("server_role").selectExpr(
        "role_name AS user_name", "connection_limit"
    )
    students_with_limits = filter_to_students(warehouse, df).join(
        limits, "user_name", "left"
    )
    return students_with_limits.fillna(
        settings.STUDENT_CONNECTION_LIMIT, "connection_limit"
    )
