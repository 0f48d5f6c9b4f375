"""Reports on rejected logins and failed queries in the server log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import is_true, most_frequent, coalesce_zero, map_value
from rollbook.functions.sessions import (
    LOGIN_FAILURE_REASONS,
    QUERY_CANCELLED,
    STATEMENT_MESSAGE,
)
from rollbook.functions.times import local_date
from rollbook.plans.sessions import deduplicate_log_lines, filter_rejected_logins
from rollbook.reports.common import filter_to_students
from rollbook.sources.warehouse import Warehouse


def connection_failures(
    spark: SparkSession, data_dir: str, *, time_zone: str = settings.TIME_ZONE
) -> DataFrame:
    """Count rejected logins per local date and cause, with the most frequently rejected user."""
    rejected_logins = deduplicate_log_lines(
        filter_rejected_logins(
            Warehouse(spark, data_dir).read("server_log"), *LOGIN_FAILURE_REASONS
        ),
        local_date("log_time", time_zone).alias("log_date"),
        map_value("sql_state_code", LOGIN_FAILURE_REASONS).alias("cause"),
        "user_name",
    )
    counts_by_user = rejected_logins.groupBy("log_date", "cause", "user_name").count()
    return counts_by_user.groupBy("log_date", "cause").agg(
        F.sum("count").alias("failure_count"),
        F.count("user_name").alias("user_count"),
        most_frequent("user_name", "count").alias("top_user"),
    )


def student_query_errors(
    spark: SparkSession, data_dir: str, *, database: str = settings.DATABASE
) -> DataFrame:
    """Summarize each student's query failures, cancellations and most frequent error code."""
    warehouse = Warehouse(spark, data_dir)
    is_error = F.col("error_severity") == "ERROR"
    is_query = is_error | F.col("message").startswith(STATEMENT_MESSAGE)
    queries = deduplicate_log_lines(
        warehouse.read("server_log").filter(
            (F.col("database_name") == database) & is_query
        ),
        "user_name",
        is_true(is_error).alias("failed"),
        F.when(is_error, F.col("sql_state_code")).alias("error_code"),
    )
    count = F.col("count")
    is_cancelled = F.col("error_code") == QUERY_CANCELLED
    counts_by_code = queries.groupBy("user_name", "failed", "error_code").count()
    error_count = coalesce_zero(F.sum(F.when(F.col("failed"), count)))
    user_stats = counts_by_code.groupBy("user_name").agg(
        F.sum(count).alias("query_count"),
        error_count.alias("error_count"),
        coalesce_zero(F.sum(F.when(is_cancelled, count))).alias("cancelled_count"),
        (error_count / F.sum(count)).alias("error_rate"),
        most_frequent("error_code", count).alias("top_error_code"),
    )
    return filter_to_students(warehouse, user_stats)
