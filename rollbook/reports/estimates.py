"""Approximate dashboard metrics that shuffle small, mergeable sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.times import local_date
from rollbook.plans.sessions import duration_ms, sessions_from_activity
from rollbook.reports.common import read_events
from rollbook.sources.scratch import materialize_with_metrics
from rollbook.sources.warehouse import Warehouse

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def approx_active_users(
    spark: SparkSession, data_dir: str, *, time_zone: str = settings.TIME_ZONE
) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each local date."""
    day = F.col("day")
    window_end = F.col("activity_date")
    # Hash user names first because the HLL sketch ignores empty strings.
    daily_sketches = (
        read_events(Warehouse(spark, data_dir))
        .groupBy(local_date("at_utc", time_zone).alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_name"), _HLL_PRECISION).alias("users"))
    )
    daily_users = F.max(F.when(day == window_end, F.hll_sketch_estimate("users")))
    return (
        daily_sketches.withColumn(
            "activity_date", F.explode(F.array(*(day + n for n in range(7))))
        )
        .groupBy("activity_date")
        .agg(
            daily_users.alias("daily_users"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.col("daily_users").isNotNull())
    )


def approx_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session length per client application."""
    sessions = sessions_from_activity(
        Warehouse(spark, data_dir).read("connection_activity")
    )
    quantiles = F.percentile_approx(
        "length", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sessions.withColumn("length", duration_ms())
        .filter(F.col("length").isNotNull())
        .groupBy(F.coalesce("application_name", F.lit("")).alias("application_name"))
        .agg(
            F.count("*").alias("session_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_errors(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the statements that account for more than ``min_share`` of all failures.

    The first pass uses a frequent-items sketch to find at most 2 / ``min_share`` candidate hashes,
    with no false negatives. The second pass counts only those candidates, so the long tail of rare
    statement texts is never shuffled.
    """
    server_log = Warehouse(spark, data_dir).read("server_log")
    failures = server_log.filter(
        (F.col("error_severity") == "ERROR") & F.col("query_text").isNotNull()
    )
    hashed = failures.select("query_text", F.xxhash64("query_text").alias("hash"))
    (frequent_hashes,) = hashed.freqItems(["hash"], min_share / 2).first()
    candidate_query = F.when(
        F.col("hash").isin(frequent_hashes), F.col("query_text")
    ).alias("query_text")
    counts, metrics = materialize_with_metrics(
        hashed.groupBy(candidate_query).agg(F.count("*").alias("estimated_count")),
        total=F.sum("estimated_count"),
    )
    is_frequent = F.col("estimated_count") > min_share * (metrics["total"] or 0)
    return counts.filter(F.col("query_text").isNotNull() & is_frequent)
