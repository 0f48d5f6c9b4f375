"""User activity summaries and feeds, in local time.

``user`` is normalized as an identifier; None selects all users. ``%`` and ``_`` are wildcards only
when ``pattern`` is set. ``caller`` is the exact name of a signed-in user and does not support
wildcards, so it can never match another user's rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.names import matches_name_filter, strip_schema
from rollbook.functions.sessions import activity_label
from rollbook.functions.times import change_time_zone
from rollbook.plans.membership import get_registered_users
from rollbook.reports.common import (
    read_students,
    filter_to_students,
    with_activity_totals,
)
from rollbook.settings import TIME_ZONE
from rollbook.sources.warehouse import Warehouse


def user_activity_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Summarize each registered user's DDL statements and connections, ordered by user."""
    warehouse = Warehouse(spark, data_dir)
    users = get_registered_users(warehouse.read("role_base")).filter(
        matches_name_filter("user_name", user, pattern)
    )
    return _build_activity_summary(warehouse, users, time_zone).orderBy("user_name")


def student_activity_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Summarize each student's activity counts and latest activity for instructors."""
    warehouse = Warehouse(spark, data_dir)
    students = read_students(warehouse).filter(
        matches_name_filter("user_name", user, pattern)
    )
    return _build_activity_summary(warehouse, students, time_zone)


def student_activity_summary_anon(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Anonymize the student summary by removing user names and identifying schema prefixes."""
    summary = student_activity_summary(
        spark, data_dir, user=user, pattern=pattern, time_zone=time_zone
    )
    return summary.withColumn("last_ddl_object", strip_schema("last_ddl_object")).drop(
        "user_name"
    )


def my_activity_summary(
    spark: SparkSession, data_dir: str, *, caller: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the caller's activity summary, if they are a registered user."""
    warehouse = Warehouse(spark, data_dir)
    current_user = get_registered_users(warehouse.read("role_base")).filter(
        F.col("user_name") == caller
    )
    return _build_activity_summary(warehouse, current_user, time_zone).drop("user_name")


def user_ddl_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """List the logged DDL statements by user, newest first."""
    return _build_ddl_report(
        Warehouse(spark, data_dir),
        matches_name_filter("user_name", user, pattern),
        time_zone,
    )


def my_ddl_activity(
    spark: SparkSession, data_dir: str, *, caller: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """List the caller's DDL statements, newest first."""
    is_caller = F.col("user_name") == caller
    return _build_ddl_report(Warehouse(spark, data_dir), is_caller, time_zone).drop(
        "user_name"
    )


def user_connection_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """List the logged connections and disconnections by user, newest first."""
    events = _read_connection_activity(Warehouse(spark, data_dir)).filter(
        matches_name_filter("user_name", user, pattern)
    )
    return _to_local_time(_sort_newest_first(events), time_zone)


def my_connection_activity(
    spark: SparkSession, data_dir: str, *, caller: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """List the caller's connections and disconnections, newest first."""
    events = _read_connection_activity(Warehouse(spark, data_dir)).filter(
        F.col("user_name") == caller
    )
    return _to_local_time(_sort_newest_first(events), time_zone).drop("user_name")


def user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Merge DDL statements, connections and disconnections into one feed, by user, newest first."""
    events = _read_activity_feed(Warehouse(spark, data_dir)).filter(
        matches_name_filter("user_name", user, pattern)
    )
    return _to_local_time(_sort_newest_first(events), time_zone)


def my_activity(
    spark: SparkSession, data_dir: str, *, caller: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the caller's activity feed, newest first."""
    events = _read_activity_feed(Warehouse(spark, data_dir)).filter(
        F.col("user_name") == caller
    )
    return _to_local_time(_sort_newest_first(events), time_zone).drop("user_name")


def student_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
    sort: bool = False,
) -> DataFrame:
    """List current students' activity for instructors; ``sort`` orders by user, newest first."""
    warehouse = Warehouse(spark, data_dir)
    events = filter_to_students(
        warehouse,
        _read_activity_feed(warehouse).filter(
            matches_name_filter("user_name", user, pattern)
        ),
    )
    return _to_local_time(_sort_newest_first(events) if sort else events, time_zone)


def student_activity_anon(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    pattern: bool = False,
    time_zone: str = TIME_ZONE,
    sort: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Anonymize the student activity feed for sharing by removing user names and schema prefixes.

    ``strict`` also nulls out indirect identifiers: session IDs, which the server log maps to user
    names, and the object name of schema-level statements.
    """
    feed = student_activity(
        spark, data_dir, user=user, pattern=pattern, time_zone=time_zone, sort=sort
    )
    feed = feed.drop("user_name").withColumn("ddl_object", strip_schema("ddl_object"))
    if not strict:
        return feed
    is_schema_ddl = F.col("ddl_operation").endswith(" SCHEMA")
    return feed.withColumns(
        {
            "session_id": F.lit(None).cast("string"),
            "ddl_object": F.when(~is_schema_ddl, F.col("ddl_object")),
        }
    )


def _build_activity_summary(
    warehouse: Warehouse, users: DataFrame, time_zone: str
) -> DataFrame:
    return with_activity_totals(warehouse, users.select("user_name")).select(
        "user_name",
        "ddl_count",
        "last_ddl_operation",
        "last_ddl_object",
        change_time_zone("last_ddl_at_utc", time_zone).alias("last_ddl_at"),
        "connection_count",
        change_time_zone("last_connection_at_utc", time_zone).alias(
            "last_connection_at"
        ),
    )


def _build_ddl_report(
    warehouse: Warehouse, user_filter: Column, time_zone: str
) -> DataFrame:
    statements = _to_local_time(
        _sort_newest_first(_read_ddl_activity(warehouse).filter(user_filter)), time_zone
    )
    return statements.withColumnRenamed("activity_at", "statement_started_at")


def _read_ddl_activity(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("ddl_activity").select(
        "user_name",
        F.col("statement_started_at_utc").alias("at_utc"),
        "session_id",
        "ddl_operation",
        "ddl_object",
    )


def _read_connection_activity(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("connection_activity").select(
        "user_name",
        F.col("activity_at_utc").alias("at_utc"),
        activity_label("activity_type").alias("activity_type"),
        "session_id",
        "application_name",
    )


def _read_activity_feed(warehouse: Warehouse) -> DataFrame:
    statements = _read_ddl_activity(warehouse).withColumn(
        "activity_type", F.lit("DDL Query")
    )
    return _read_connection_activity(warehouse).unionByName(
        statements, allowMissingColumns=True
    )


def _sort_newest_first(events: DataFrame) -> DataFrame:
    """Sort by user, newest first, using UTC because local times repeat when DST ends."""
    return events.orderBy("user_name", F.desc("at_utc"))


def _to_local_time(events: DataFrame, time_zone: str) -> DataFrame:
    localized = events.withColumn("at_utc", change_time_zone("at_utc", time_zone))
    return localized.withColumnRenamed("at_utc", "activity_at")
