"""Migration of activity tables from the legacy schema, which has no session IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.sessions import CONNECT
from rollbook.operators.joins import union_all
from rollbook.plans.connections import ACTIVITY_COLUMNS, repeated_keys
from rollbook.settings import UNKNOWN_SESSION_ID
from rollbook.sources.warehouse import Warehouse


def upgrade_activity_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate both activity tables to the current schema. Current data passes through unchanged.

    Each data directory is read separately, using the schema of its own files.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    connection_parts, ddl_parts = (
        [spark.read.parquet(path) for path in store.snapshot.paths(table)]
        for table in ("connection_activity", "ddl_activity")
    )
    return upgrade_parts(store, connection_parts, ddl_parts)


def upgrade_parts(
    store: Warehouse,
    connection_parts: Sequence[DataFrame],
    ddl_parts: Sequence[DataFrame],
) -> DataFrame:
    """Overwrite both activity tables from parts in either schema, and return their union.

    Duplicate connection keys are recorded in ``connection_key_violation``. Their rows are
    retained, since activity is never deleted.
    """
    upgraded = map(_upgrade_connections, connection_parts)
    connections = union_all(store.empty("connection_activity"), *upgraded)
    statements = union_all(store.empty("ddl_activity"), *map(_upgrade_ddl, ddl_parts))
    store.replace("connection_activity", connections)
    store.replace("ddl_activity", statements)
    store.replace("connection_key_violation", repeated_keys(connections))
    store.commit()

    connections = store.read("connection_activity").select(
        F.lit("connection_activity").alias("source_table"), *ACTIVITY_COLUMNS
    )
    statements = store.read("ddl_activity").select(
        F.lit("ddl_activity").alias("source_table"),
        "user_name",
        F.col("statement_started_at_utc").alias("activity_at_utc"),
        "session_id",
        "ddl_operation",
        "ddl_object",
    )
    return connections.unionByName(statements, allowMissingColumns=True)


def _upgrade_connections(part: DataFrame) -> DataFrame:
    """Migrate legacy rows, which record only connect events and have no session or client."""
    if "session_id" in part.columns:
        return part
    return part.withColumnRenamed("accepted_at_utc", "activity_at_utc").withColumns(
        {"activity_type": F.lit(CONNECT), "session_id": F.lit(UNKNOWN_SESSION_ID)}
    )


def _upgrade_ddl(part: DataFrame) -> DataFrame:
    if "session_id" in part.columns:
        return part
    return part.withColumn("session_id", F.lit(UNKNOWN_SESSION_ID))
