"""Maintenance jobs for growing tables. As with any commit, existing files are left in place."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.sources.files import list_files
from rollbook.sources.warehouse import Warehouse

# Tables that every load appends files to, mapped to the column that loads use for lookups.
_SORT_COLUMNS = {
    "connection_activity": "session_id",
    "ddl_activity": "session_id",
    "rejected_connection": "session_id",
    "lost_connection": "session_id",
    "tracked_session": "session_id",
    "activity_totals": "user_name",
    "open_session": "user_name",
    "session_counts": "user_name",
    "team_history": "team_name",
    "team_membership": "team_name",
    "ingested_event_file": "path",
    "login_refusal": "window_date",
    "login_alert": "window_date",
    "applied_request": "request_id",
    "refused_request": "request_id",
}
_ACTIVITY_TABLES = ("connection_activity", "ddl_activity")


def compact_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the activity and auxiliary tables into a few large files, and return row counts.

    Every load adds small files. After compaction, loads can again skip all but the newest files.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    fragmented_tables = [
        table for table in _SORT_COLUMNS if len(store.snapshot.paths(table)) > 1
    ]
    tables = sorted({*_ACTIVITY_TABLES, *fragmented_tables})
    for table in tables:
        df = store.read(table)
        sort_column = _SORT_COLUMNS[table]
        # Sort by the other columns too, to avoid skew from rows sharing a placeholder session ID.
        store.replace(table, df.orderBy(sort_column, *df.drop(sort_column).columns))
    store.commit()
    return _count_rows(store, tables)


def truncate_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate the activity tables for a new term, and return the deleted row counts.

    This is the only operation that deletes activity from the tables.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    deleted_counts = _count_rows(store, _ACTIVITY_TABLES)
    for table in _ACTIVITY_TABLES:
        store.replace(table, store.empty(table))
    store.commit()
    return deleted_counts


def obsolete_files(
    spark: SparkSession, data_dir: str, *, keep_versions: int = 10
) -> DataFrame:
    """List files written by commits that none of the latest ``keep_versions`` versions references.

    Nothing is deleted here. The files are safe to delete unless another warehouse was created from
    an older version of this one. Files from a commit that may be in progress are never listed.
    """
    store = Warehouse(spark, data_dir)
    versions = range(store.version, max(store.version - max(keep_versions, 1), 0), -1)
    referenced_paths = {
        p
        for v in versions
        for paths in store.snapshot_at(v).tables.values()
        for p in paths
    }
    referenced_df = spark.createDataFrame(
        [(path,) for path in referenced_paths], "used string"
    )
    relative_path = F.substr("path", F.lit(len(store.folder) + 1))
    version = F.regexp_extract(
        relative_path, r"^/\w+/(\d+)-\p{XDigit}{32}/", 1
    ).try_cast("bigint")
    candidates = list_files(spark, [store.folder]).filter(version <= store.version)
    for path in (F.col("path"), F.regexp_replace("path", "/[^/]*$", "")):
        candidates = candidates.join(referenced_df, path == F.col("used"), "left_anti")
    return candidates


def _count_rows(store: Warehouse, tables: Iterable[str]) -> DataFrame:
    count = F.count("*").alias("row_count")
    return union_all(
        *(store.read(t).agg(F.lit(t).alias("table_name"), count) for t in tables)
    )
