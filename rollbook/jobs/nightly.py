"""Nightly refresh of the connection and DDL activity tables and their per-user totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.jobs.ddl_ingest import ingest_firings
from rollbook.jobs.log_import import import_daily_files
from rollbook.plans.activity import event_counts, build_activity_events
from rollbook.plans.membership import get_registered_users
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Snapshot, Warehouse

_ACTIVITY_TABLES = ("connection_activity", "ddl_activity")
_COUNT_COLUMNS = ("connection_count", "ddl_count")
_LAST_TIMESTAMP_COLUMNS = ("last_connection_at_utc", "last_ddl_at_utc")


def nightly_activity_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_dir: str | None = None,
    database: str = settings.DATABASE,
    today: date | None = None,
) -> DataFrame:
    """Import logs, ingest DDL events, then publish per-user totals and new activity counts.

    Each step is idempotent and commits separately, so an interrupted run is safe to retry. The
    starting warehouse version is checkpointed until the totals are published, so rows loaded by
    an interrupted run still count as new.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    if store.snapshot.progress.get("night_began_at") is None:
        store.commit(night_began_at=store.version + 1)
    start_snapshot = store.snapshot_at(store.snapshot.progress["night_began_at"])
    import_daily_files(store, log_dir, database, today)
    ingest_firings(store)

    running_totals = materialize(_running_totals(store))
    delta = _aggregate_user_totals(_read_events_since(store, start_snapshot))
    new_counts = delta.selectExpr(
        "user_name", *(f"{col} AS new_{col}" for col in _COUNT_COLUMNS)
    )
    users = get_registered_users(store.read("role_base"))
    totals = users.join(running_totals, "user_name", "left").join(
        new_counts, "user_name", "left"
    )
    store.replace("running_totals", running_totals)
    store.replace("nightly_totals", totals.fillna(0))
    store.commit(night_began_at=None, totals_counted_at=store.version)
    return store.read("nightly_totals")


def _running_totals(store: Warehouse) -> DataFrame:
    """Compute totals for all users, registered or not, incrementally where possible.

    The full history is scanned only on the first run or after an activity table is rewritten.
    """
    checkpoint = store.appended_to_since("totals_counted_at", *_ACTIVITY_TABLES)
    if checkpoint is None:
        return _aggregate_user_totals(
            build_activity_events(*map(store.read, _ACTIVITY_TABLES))
        )
    subtotals = store.read("running_totals").unionByName(
        _aggregate_user_totals(_read_events_since(store, checkpoint))
    )
    return subtotals.groupBy("user_name").agg(
        *(F.sum(col).alias(col) for col in _COUNT_COLUMNS),
        *(F.max(col).alias(col) for col in _LAST_TIMESTAMP_COLUMNS),
    )


def _read_events_since(store: Warehouse, snapshot: Snapshot) -> DataFrame:
    return build_activity_events(
        *(store.read_added(table, snapshot) for table in _ACTIVITY_TABLES)
    )


def _aggregate_user_totals(activity: DataFrame) -> DataFrame:
    is_ddl = F.col("is_ddl")
    event_time = F.col("at_utc")
    return activity.groupBy("user_name").agg(
        *event_counts(),
        F.max(F.when(~is_ddl, event_time)).alias("last_connection_at_utc"),
        F.max(F.when(is_ddl, event_time)).alias("last_ddl_at_utc"),
    )
