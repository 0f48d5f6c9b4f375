"""A unified event view of connection and DDL activity, and per-user activity totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import coalesce_zero
from rollbook.functions.sessions import CONNECT

TOTAL_COLUMNS = (
    "ddl_count",
    "last_ddl_operation",
    "last_ddl_object",
    "last_ddl_at_utc",
    "connection_count",
    "last_connection_at_utc",
)


def filter_connect_events(connection_activity: DataFrame) -> DataFrame:
    """Return only connect events. Disconnects do not count as user activity."""
    return connection_activity.filter(F.col("activity_type") == CONNECT)


def build_activity_events(
    connection_activity: DataFrame, ddl_activity: DataFrame
) -> DataFrame:
    """Union connect and DDL events as (user_name, at_utc, is_ddl, ddl_operation, ddl_object)."""
    connect_events = filter_connect_events(connection_activity).selectExpr(
        "user_name", "activity_at_utc AS at_utc", "false AS is_ddl"
    )
    ddl_events = ddl_activity.selectExpr(
        "user_name",
        "statement_started_at_utc AS at_utc",
        "true AS is_ddl",
        "ddl_operation",
        "ddl_object",
    )
    return connect_events.unionByName(ddl_events, allowMissingColumns=True)


def event_counts() -> list[Column]:
    """Return ``connection_count`` and ``ddl_count`` aggregates for ``build_activity_events`` rows."""
    is_ddl = F.col("is_ddl")
    return [
        F.count_if(~is_ddl).alias("connection_count"),
        F.count_if(is_ddl).alias("ddl_count"),
    ]


def ddl_sort_key(started_at_col: str) -> Column:
    """Return a struct that orders DDL statements by start time, then operation, then object."""
    return F.struct(
        F.col(started_at_col).alias("last_ddl_at_utc"),
        F.col("ddl_operation").alias("last_ddl_operation"),
        F.col("ddl_object").alias("last_ddl_object"),
    )


def aggregate_ddl_totals(ddl_activity: DataFrame) -> DataFrame:
    """Return the DDL statement count and the latest statement for each user name."""
    latest = F.max(ddl_sort_key("statement_started_at_utc")).alias("latest")
    totals = ddl_activity.groupBy("user_name").agg(
        F.count("*").alias("ddl_count"), latest
    )
    return totals.select("user_name", "ddl_count", "latest.*")


def aggregate_connection_totals(connection_activity: DataFrame) -> DataFrame:
    """Return the connection count and the latest connection time for each user name."""
    return (
        filter_connect_events(connection_activity)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("connection_count"),
            F.max("activity_at_utc").alias("last_connection_at_utc"),
        )
    )


def with_totals(
    users: DataFrame, connection_activity: DataFrame, ddl_activity: DataFrame
) -> DataFrame:
    """Add ``TOTAL_COLUMNS`` to each user, aggregating before the joins to avoid skew."""
    return (
        users.join(aggregate_ddl_totals(ddl_activity), "user_name", "left")
        .join(aggregate_connection_totals(connection_activity), "user_name", "left")
        .withColumns(
            {
                count_col: coalesce_zero(count_col)
                for count_col in ("ddl_count", "connection_count")
            }
        )
        .select(*users.columns, *TOTAL_COLUMNS)
    )
