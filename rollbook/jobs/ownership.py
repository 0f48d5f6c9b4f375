"""Ownership reassignment for individual objects or all of a role's objects in a schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import flag_matches, skew_join
from rollbook.operators.ordered import with_preceding_max
from rollbook.plans.ownership import (
    find_blocked_ownership_keys,
    resolve_object_transfers,
    with_new_owners,
)
from rollbook.plans.requests import (
    OBJECT_KEY,
    schema_reassignment_status,
    object_reassignment_status,
    parse_schema_reassignments,
    parse_object_reassignments,
    signature,
)
from rollbook.plans.standing import with_role_flag
from rollbook.sources import queue
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def reassign_object_owner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign individual objects in request order and report each previous owner.

    Indexes and TOAST tables cannot be reassigned directly; they inherit their table's owner.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    catalog = store.read("catalog_object")
    outcomes = materialize(validate_object_moves(store))
    is_accepted = F.col("status") == "moved"
    transfer = F.struct("request_id", "new_owner")

    latest_transfers = (
        outcomes.filter(is_accepted)
        .groupBy("object_id")
        .agg(F.max(transfer).alias("move"))
    )
    parent_transfers = latest_transfers.withColumnRenamed("object_id", "parent_id")
    child_transfers = skew_join(catalog, parent_transfers, "parent_id", "inner")
    transfers = latest_transfers.unionByName(
        child_transfers.select("object_id", "move")
    )
    transfers = transfers.groupBy("object_id").agg(
        F.max("move")["new_owner"].alias("new_owner")
    )
    store.replace("catalog_object", with_new_owners(catalog, transfers))
    queue.record(store, outcomes)
    store.commit()

    history = with_preceding_max(
        outcomes.filter(is_accepted), ["object_id"], "request_id", previous=transfer
    )
    old_owner = F.coalesce("previous.new_owner", "owner_name").alias("old_owner")
    applied = history.select(
        "request_id", "status", "object_id", old_owner, "new_owner"
    )
    skipped = outcomes.filter(~is_accepted).select("request_id", "status", "new_owner")
    return applied.unionByName(skipped, allowMissingColumns=True)


def reassign_owned_in_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign all of a role's objects in a schema, including overloads, indexes and TOAST tables.

    Returns each object's resulting owner and the request, if any, that reassigned it. Requests are
    validated against the stored catalog; if several match an object, the earliest is applied.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    catalog = store.read("catalog_object")
    requests = parse_schema_reassignments(
        queue.read_pending(store, "reassign_in_schema")
    )
    requests = with_role_flag(
        requests, "new_owner", store.read("server_role"), "owner_is_defined"
    )
    requests = flag_matches(
        requests, find_blocked_ownership_keys(catalog), "has_foreign_table"
    )
    outcomes = materialize(requests.withColumn("status", schema_reassignment_status()))
    transfers = materialize(
        resolve_object_transfers(catalog, outcomes.filter(F.col("status") == "moved"))
    )
    store.replace("catalog_object", with_new_owners(catalog, transfers))
    queue.record(store, outcomes)
    store.commit()
    updated_catalog = store.read("catalog_object").join(transfers, "object_id", "left")
    return updated_catalog.select("object_id", "owner_name", "request_id")


def validate_object_moves(store: Warehouse) -> DataFrame:
    """Return pending object reassignments with ``status``, ``object_id`` and the current owner."""
    object_lookup = (
        store.read("catalog_object")
        .withColumn("signature", signature())
        .groupBy(*OBJECT_KEY)
        .agg(
            F.min("object_id").alias("object_id"),
            F.min_by("owner_name", "object_id").alias("owner_name"),
        )
    )
    requests = parse_object_reassignments(queue.read_pending(store, "reassign_object"))
    enriched = skew_join(requests, object_lookup, OBJECT_KEY)
    enriched = with_role_flag(
        enriched, "new_owner", store.read("server_role"), "owner_is_defined"
    )
    return enriched.withColumn("status", object_reassignment_status())
