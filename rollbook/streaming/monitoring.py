"""Streaming jobs that monitor open sessions and rejected logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import coalesce_zero
from rollbook.functions.sessions import TOO_MANY_CONNECTIONS, WRONG_PASSWORD
from rollbook.operators.joins import semi_join, filter_to_batch_ranges, anti_join
from rollbook.plans.connections import LINE_KEY
from rollbook.plans.sessions import (
    is_open,
    filter_rejected_logins,
    sessions_from_activity,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.merge import BatchUpsert
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, StreamingJob

_SESSION_KEY = ["user_name", "session_id"]
_SESSION_TIME_COLUMNS = ("connected_at_utc", "disconnected_at_utc")
_ALERT_KEY = ["user_name", "window_start_utc", "window_date"]


def stream_open_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's open and closed session counts.

    Connect and disconnect events may arrive in any order. Each batch looks up only the affected
    sessions and applies the delta between their old and new states, so historical closed sessions
    are not recounted.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)

    def stage_batch(batch: DataFrame) -> None:
        incoming = sessions_from_activity(batch).select(
            *_SESSION_KEY, *_SESSION_TIME_COLUMNS
        )
        session_merge = BatchUpsert(
            store, "tracked_session", incoming, _SESSION_KEY, "session_id"
        )
        min_timestamps = (
            F.min(column).alias(column) for column in _SESSION_TIME_COLUMNS
        )
        combined = session_merge.matched.unionByName(incoming)
        updated = materialize(combined.groupBy(*_SESSION_KEY).agg(*min_timestamps))
        open_merge = BatchUpsert(
            store, "open_session", updated, ["user_name"], "user_name"
        )
        counts_merge = BatchUpsert(
            store, "session_counts", updated, ["user_name"], "user_name"
        )
        unchanged_open = open_merge.matched.join(updated, _SESSION_KEY, "left_anti")
        open_sessions = unchanged_open.unionByName(
            updated.filter(is_open()).select(*unchanged_open.columns)
        )
        session_merge.upsert(updated)
        open_merge.upsert(open_sessions)
        counts_merge.upsert(
            _update_session_counts(
                counts_merge.matched, session_merge.matched, updated, open_sessions
            )
        )

    inputs = ["connection_activity"]
    state_tables = ["tracked_session", "open_session", "session_counts"]
    StreamingJob(
        "open_sessions", store, inputs, lambda df: df, stage_batch, state_tables
    ).run(data_dir, pace)
    return store.read("session_counts")


def _update_session_counts(
    counts: DataFrame, previous: DataFrame, updated: DataFrame, open_sessions: DataFrame
) -> DataFrame:
    def build_count_deltas(sessions: DataFrame, sign: int) -> DataFrame:
        has_start, has_end = (
            F.col(column).isNotNull() for column in _SESSION_TIME_COLUMNS
        )
        return sessions.select(
            "user_name",
            F.when(has_end & has_start, sign).alias("closed_count"),
            F.when(has_end & ~has_start, sign).alias("no_start_count"),
        )

    deltas = build_count_deltas(updated, 1).union(build_count_deltas(previous, -1))
    return (
        counts.select(*deltas.columns)
        .union(deltas)
        .unionByName(open_sessions, allowMissingColumns=True)
        .groupBy("user_name")
        .agg(
            F.count("session_id").alias("open_count"),
            coalesce_zero(F.sum("closed_count")).alias("closed_count"),
            coalesce_zero(F.sum("no_start_count")).alias("no_start_count"),
            F.min("connected_at_utc").alias("oldest_open_utc"),
        )
    )


def stream_login_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_minutes: int = 10,
    min_refusals: int = 2,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a user is repeatedly rejected for a wrong password or the connection limit.

    Rejected logins are deduplicated in case a log line is delivered more than once. Counts are
    recomputed for each window that receives a new rejection.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    window_start = F.window("log_time", f"{window_minutes} minutes")["start"]

    def select_rejected_logins(log: DataFrame) -> DataFrame:
        return (
            filter_rejected_logins(log, WRONG_PASSWORD, TOO_MANY_CONNECTIONS)
            .dropna(subset="user_name")
            .select(
                *LINE_KEY,
                "user_name",
                window_start.alias("window_start_utc"),
                "sql_state_code",
            )
            .withColumn("window_date", F.col("window_start_utc").cast("date"))
        )

    def stage_batch(batch: DataFrame) -> None:
        existing = filter_to_batch_ranges(
            store.read("login_refusal"), batch, "window_date"
        )
        new_rejections = materialize(
            anti_join(batch.distinct(), existing.select(*LINE_KEY))
        )
        sql_state = F.col("sql_state_code")
        alerts = (
            semi_join(existing, new_rejections.select(*_ALERT_KEY))
            .unionByName(new_rejections)
            .groupBy(*_ALERT_KEY)
            .agg(
                F.count_if(sql_state == WRONG_PASSWORD).alias("password_failures"),
                F.count_if(sql_state == TOO_MANY_CONNECTIONS).alias("limit_refusals"),
            )
            .filter(
                F.col("password_failures") + F.col("limit_refusals") >= min_refusals
            )
        )
        store.append(
            "login_refusal", new_rejections.sortWithinPartitions("window_date")
        )
        BatchUpsert(
            store, "login_alert", new_rejections, _ALERT_KEY, "window_date"
        ).upsert(alerts)

    StreamingJob(
        "login_alerts", store, ["server_log"], select_rejected_logins, stage_batch
    ).run(data_dir, pace)
    return store.read("login_alert").drop("window_date")
