"""Engagement reports on activity volume, visits, team contributions and table lifetimes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import is_true, coalesce_zero
from rollbook.functions.names import extract_schema_name
from rollbook.functions.times import local_date, since_epoch
from rollbook.operators.joins import skew_join
from rollbook.operators.ordered import with_preceding_max
from rollbook.plans.activity import event_counts
from rollbook.plans.membership import (
    get_registered_teams,
    get_registered_users,
    get_team_memberships,
)
from rollbook.reports.common import read_events, filter_to_students
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def users_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registered users who have never connected or never run a DDL statement."""
    warehouse = Warehouse(spark, data_dir)
    counts = read_events(warehouse).groupBy("user_name").agg(*event_counts())
    return (
        get_registered_users(warehouse.read("role_base"))
        .join(counts, "user_name", "left")
        .select(
            "user_name",
            "full_name",
            (coalesce_zero("connection_count") == 0).alias("never_connected"),
            (coalesce_zero("ddl_count") == 0).alias("never_ran_ddl"),
        )
        .filter(F.col("never_connected") | F.col("never_ran_ddl"))
    )


def having_excess(
    spark: SparkSession,
    data_dir: str,
    *,
    max_connections: int = 5,
    max_statements: int = 10,
    time_zone: str = settings.TIME_ZONE,
) -> DataFrame:
    """Find the local dates on which a user exceeded the connection or DDL statement limit."""
    too_many_connections = F.col("connection_count") > max_connections
    return (
        read_events(Warehouse(spark, data_dir))
        .groupBy("user_name", local_date("at_utc", time_zone).alias("activity_date"))
        .agg(*event_counts())
        .filter(too_many_connections | (F.col("ddl_count") > max_statements))
    )


def student_visits(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each student's activity into numbered visits, split at gaps over ``gap_minutes``.

    Clients open several connections per visit, so visits measure attendance better than
    connection counts do.
    """
    warehouse = Warehouse(spark, data_dir)
    gap = timedelta(minutes=gap_minutes)
    # Events in a time bucket as wide as the gap always share a visit. Pre-aggregating limits the
    # window to one row per bucket (48 per user per day by default), regardless of event volume.
    time_buckets = (
        read_events(warehouse)
        .groupBy("user_name", since_epoch("at_utc", gap).alias("cell"))
        .agg(
            F.min("at_utc").alias("first_at"),
            F.max("at_utc").alias("last_at"),
            *event_counts(),
        )
    )
    user_window = Window.partitionBy("user_name").orderBy("cell")
    continues_visit = is_true(
        F.col("first_at") - F.lag("last_at").over(user_window) <= F.lit(gap)
    )
    return (
        filter_to_students(warehouse, time_buckets)
        .withColumn("starts_visit", ~continues_visit)
        .withColumn("visit_no", F.count_if("starts_visit").over(user_window))
        .groupBy("user_name", "visit_no")
        .agg(
            F.min("first_at").alias("started_at_utc"),
            F.max("last_at").alias("ended_at_utc"),
            F.sum("connection_count").alias("connection_count"),
            F.sum("ddl_count").alias("ddl_count"),
        )
    )


def team_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's share of the DDL statements that a team's members ran in its schema."""
    warehouse = Warehouse(spark, data_dir)
    role_base = warehouse.read("role_base")
    ddl_stats = (
        warehouse.read("ddl_activity")
        .withColumns(
            {
                "member_name": F.col("user_name"),
                "schema_name": extract_schema_name("ddl_object"),
            }
        )
        .groupBy("member_name", "schema_name")
        .agg(
            F.count("*").alias("done"),
            F.max("statement_started_at_utc").alias("last_ddl_at_utc"),
        )
    )
    members = materialize(
        get_team_memberships(role_base, warehouse.read("role_edge"))
        .join(get_registered_teams(role_base), "team_name")
        .join(ddl_stats, ["member_name", "schema_name"], "left")
    )
    totals = members.groupBy("team_name").agg(F.sum("done").alias("team_total"))
    return skew_join(members, totals, "team_name").select(
        "team_name",
        "member_name",
        coalesce_zero("done").alias("ddl_count"),
        "last_ddl_at_utc",
        F.try_divide(coalesce_zero("done"), "team_total").alias("ddl_share"),
    )


def table_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each table's creation time, ALTER count and drop time.

    Table names can be reused. Each ALTER or DROP is attributed to the latest CREATE strictly
    before it, and ALTER statements are counted until the table is first dropped.
    """
    create = "CREATE TABLE"
    alter = "ALTER TABLE"
    drop = "DROP TABLE"
    operation = F.col("ddl_operation")
    event_time = F.col("statement_started_at_utc")
    table_events = (
        Warehouse(spark, data_dir)
        .read("ddl_activity")
        .filter(operation.isin(create, alter, drop))
        .filter(F.col("ddl_object") != settings.UNKNOWN_OBJECT)
        .groupBy("ddl_object", event_time)
        .agg(
            F.min(F.when(operation == create, F.col("user_name"))).alias("creator"),
            F.min(F.when(operation == drop, event_time)).alias("dropped_at"),
            F.count_if(operation == alter).alias("alters"),
        )
    )
    is_creation = F.col("creator").isNotNull()
    table_events = with_preceding_max(
        table_events,
        ["ddl_object"],
        "statement_started_at_utc",
        last_creation=F.when(is_creation, event_time),
        last_drop=F.col("dropped_at"),
    )
    # A table can be dropped and recreated at one timestamp, so a row may belong to two lifetimes.
    last_created_at = F.col("last_creation")
    was_dropped = is_true(F.col("last_drop") > last_created_at)
    creation_times = F.array(
        F.when(is_creation, event_time), F.when(~was_dropped, last_created_at)
    )
    is_lifetime_start = F.col("created_at_utc") == event_time
    return (
        table_events.withColumn("created_at_utc", F.explode(creation_times))
        .filter(F.col("created_at_utc").isNotNull())
        .groupBy("ddl_object", "created_at_utc")
        .agg(
            F.min(F.when(is_lifetime_start, F.col("creator"))).alias("created_by"),
            F.min(F.when(~is_lifetime_start, F.col("dropped_at"))).alias(
                "dropped_at_utc"
            ),
            F.sum(F.when(is_lifetime_start, 0).otherwise(F.col("alters"))).alias(
                "alter_count"
            ),
        )
    )
