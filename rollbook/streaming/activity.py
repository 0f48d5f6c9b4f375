"""Streaming ingestion and running totals for connection and DDL activity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.plans.activity import ddl_sort_key, event_counts, build_activity_events
from rollbook.plans.connections import (
    ACCEPTED,
    ACTIVITY_COLUMNS,
    ACTIVITY_KEY,
    LINE_KEY,
    check_lines,
    connection_rows,
    first_lines,
)
from rollbook.plans.firings import (
    FIRING_COLUMNS,
    FIRING_KEY,
    get_first_object_per_firing,
    logged_firings,
)
from rollbook.sources.log_folder import read_log_files, stream_file_names
from rollbook.sources.log_records import invalid_records, parse_log_records
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.merge import BatchUpsert
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, StreamingJob


def stream_connection_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_dir: str | None = None,
    database: str = settings.DATABASE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream log lines, including late arrivals, into a new connection activity table.

    Deduplicates by session and activity type, keeping the earliest line even if it arrives last.
    Lines that fail validation go to ``rejected_connection``. The source is ``server_log``, or the
    CSV files in ``log_dir``, which must be complete and uniquely named. Invalid CSV records go to
    ``quarantined_log_record``.
    """
    store = Warehouse.for_job(
        spark, data_dir, output_dir, start_empty=("connection_activity",)
    )

    def stage_batch(batch: DataFrame) -> None:
        validated = check_lines(batch, store.read("role_base"))
        is_accepted = F.col("status") == ACCEPTED
        accepted = validated.filter(is_accepted).drop("status")
        rejected = validated.filter(~is_accepted)
        activity_merge = BatchUpsert(
            store, "connection_activity", accepted, ACTIVITY_KEY, "session_id"
        )
        activity_merge.upsert(first_lines(activity_merge.matched.unionByName(accepted)))
        rejected_key = [*LINE_KEY, "activity_at_utc"]
        rejected_merge = BatchUpsert(
            store, "rejected_connection", rejected, rejected_key, "session_id"
        )
        rejected_merge.upsert(rejected.distinct())

    def stage_files(batch: DataFrame) -> None:
        records = read_log_files(spark, log_dir, [name for (name,) in batch.collect()])
        parsed = materialize(parse_log_records(records))
        store.append("quarantined_log_record", invalid_records(parsed))
        stage_batch(
            connection_rows(
                parsed.filter("problem IS NULL AND log_time IS NOT NULL"), database
            )
        )

    if log_dir is None:
        select_connections = partial(connection_rows, database=database)
        StreamingJob(
            "connection_log", store, ["server_log"], select_connections, stage_batch
        ).run(data_dir, pace)
    else:
        read_file_names = partial(stream_file_names, spark, log_dir, pace.max_files)
        StreamingJob(
            "connection_log_files", store, [], read_file_names, stage_files
        ).run(data_dir, pace)
    return store.read("connection_activity").select(*ACTIVITY_COLUMNS)


def stream_ddl_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream trigger firings into a new DDL activity table.

    A firing's rows may be duplicated or split across micro-batches.
    """
    store = Warehouse.for_job(
        spark, data_dir, output_dir, start_empty=("ddl_activity",)
    )

    def stage_batch(batch: DataFrame) -> None:
        firings = logged_firings(batch, store.read("role_base"))
        activity_merge = BatchUpsert(
            store, "ddl_activity", firings, FIRING_KEY, "session_id"
        )
        activity_merge.upsert(
            get_first_object_per_firing(activity_merge.matched.unionByName(firings))
        )

    StreamingJob(
        "ddl_events", store, ["ddl_trigger_event"], lambda df: df, stage_batch
    ).run(data_dir, pace)
    return store.read("ddl_activity").select(*FIRING_COLUMNS)


def stream_activity_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's totals and latest activity from the connection and DDL streams.

    Spark's state store holds one row per user, and each batch upserts the users that it changed.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)

    def stage_batch(batch: DataFrame) -> None:
        BatchUpsert(store, "activity_totals", batch, ["user_name"], "user_name").upsert(
            batch
        )

    inputs = ["connection_activity", "ddl_activity"]
    state_tables = ["activity_totals"]
    StreamingJob(
        "activity_totals",
        store,
        inputs,
        _aggregate_activity_totals,
        stage_batch,
        state_tables,
    ).run(data_dir, pace)
    return store.read("activity_totals")


def _aggregate_activity_totals(
    connection_activity: DataFrame, ddl_activity: DataFrame
) -> DataFrame:
    is_ddl = F.col("is_ddl")
    return (
        build_activity_events(connection_activity, ddl_activity)
        .groupBy("user_name")
        .agg(
            *event_counts(),
            F.max(F.when(is_ddl, ddl_sort_key("at_utc"))).alias("latest"),
            F.max(F.when(~is_ddl, F.col("at_utc"))).alias("last_connection_at_utc"),
        )
        .select("*", "latest.*")
        .drop("latest")
    )
