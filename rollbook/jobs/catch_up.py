"""Backfill of shipped log files, equivalent to running each daily import in order."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import is_true
from rollbook.functions.times import timestamp_literal
from rollbook.operators.joins import filter_to_batch_ranges
from rollbook.plans.connections import (
    ACCEPTED,
    ACTIVITY_KEY,
    LINE_ORDER,
    check_lines,
    connection_rows,
    first_lines,
    high_water_mark,
    type_counts,
)
from rollbook.sources.scratch import materialize, short_lived
from rollbook.sources.warehouse import Warehouse


def import_daily_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = settings.DATABASE,
    through: date | None = None,
    days_per_commit: int = 31,
) -> DataFrame:
    """Backfill daily log files in date order and report imported and late row counts per day.

    Each day imports only lines newer than its starting watermark (the latest stored timestamp);
    late lines go to ``lost_connection``. A restart resumes after the last committed day.
    ``through`` is the inclusive end date. ``days_per_commit`` trades throughput against the work
    lost on failure and does not affect the result.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    days = store.read("server_log").select("file_date").distinct()
    backlog = days.join(store.read("catch_up_summary"), "file_date", "left_anti")
    pending_days = sorted(
        day for (day,) in backlog.collect() if through is None or day <= through
    )
    for offset in range(0, len(pending_days), days_per_commit):
        with short_lived(spark):
            _import_days(
                store, database, pending_days[offset : offset + days_per_commit]
            )
    return store.read("catch_up_summary")


def _import_days(store: Warehouse, database: str, days: list[date]) -> None:
    existing = store.read("connection_activity")
    log = store.read("server_log").filter(F.col("file_date").isin(days))
    lines = connection_rows(log, database, "file_date")
    valid_lines = check_lines(lines, store.read("role_base")).filter(
        F.col("status") == ACCEPTED
    )
    deduplicated = materialize(first_lines(valid_lines, ["file_date", *LINE_ORDER]))
    seen_keys = existing.select(*ACTIVITY_KEY).union(
        store.read("lost_connection").select(*ACTIVITY_KEY)
    )
    seen_keys = filter_to_batch_ranges(seen_keys, deduplicated, "session_id").distinct()
    new_lines = materialize(deduplicated.join(seen_keys, ACTIVITY_KEY, "left_anti"))

    # One watermark row per day in this batch, so the table is small enough to broadcast.
    watermarks = materialize(
        _compute_watermarks(new_lines, days, high_water_mark(existing).utc)
    )
    is_late = is_true(F.col("activity_at_utc") <= F.col("mark_before"))
    joined = new_lines.join(F.broadcast(watermarks), "file_date")
    late_count = F.count_if(is_late).alias("num_lost")
    counts = joined.groupBy("file_date").agg(*type_counts(~is_late), late_count)
    store.append(
        "connection_activity",
        joined.filter(~is_late).sortWithinPartitions("session_id"),
    )
    store.append("lost_connection", joined.filter(is_late))
    store.append(
        "catch_up_summary", watermarks.join(counts, "file_date", "left").fillna(0)
    )
    store.commit()


def _compute_watermarks(
    lines: DataFrame, days: list[date], initial_watermark: datetime | None
) -> DataFrame:
    """Compute the watermark before and after each day's import.

    A day's latest line either advances the watermark or is late, so the watermark is a running
    maximum and can be computed without importing the days sequentially.
    """
    calendar = lines.sparkSession.range(1).select(
        F.explode(F.lit(days)).alias("file_date")
    )
    daily_max = lines.groupBy("file_date").agg(F.max("activity_at_utc").alias("newest"))
    date_window = Window.orderBy("file_date")

    def running_watermark(frame_end: int) -> Column:
        frame = date_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.greatest(
            timestamp_literal(initial_watermark), F.max("newest").over(frame)
        )

    return calendar.join(daily_max, "file_date", "left").select(
        "file_date",
        running_watermark(-1).alias("mark_before"),
        running_watermark(Window.currentRow).alias("mark_utc"),
    )
