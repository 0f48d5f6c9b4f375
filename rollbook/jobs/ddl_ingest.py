"""Incremental ingestion of DDL trigger events into the append-only DDL activity table."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import filter_to_batch_ranges, anti_join
from rollbook.plans.firings import FIRING_COLUMNS, FIRING_KEY, logged_firings
from rollbook.sources.files import list_files
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def ingest_ddl_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest registered users' DDL statements from raw trigger events and return the new rows."""
    store = Warehouse.for_job(spark, data_dir, output_dir)
    start_snapshot = store.snapshot
    ingest_firings(store)
    return store.read_added("ddl_activity", start_snapshot).select(*FIRING_COLUMNS)


def ingest_firings(store: Warehouse) -> None:
    """Append an activity row for each new trigger firing and commit.

    Only event files added or modified since the last run are read. Firings are deduplicated
    against existing rows, regardless of how late a duplicate arrives.
    """
    event_files = list_files(store.spark, store.snapshot.paths("ddl_trigger_event"))
    pending_files = materialize(
        anti_join(event_files, store.read("ingested_event_file"))
    )
    events = store.read_paths(
        "ddl_trigger_event", [row.path for row in pending_files.collect()]
    )
    firings = materialize(logged_firings(events, store.read("role_base")))
    existing = filter_to_batch_ranges(store.read("ddl_activity"), firings, "session_id")
    new_firings = firings.join(
        existing.select(*FIRING_KEY).distinct(), FIRING_KEY, "left_anti"
    )
    store.append("ddl_activity", new_firings.sortWithinPartitions("session_id"))
    store.append("ingested_event_file", pending_files)
    store.commit()
