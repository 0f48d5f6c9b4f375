"""Resolve object ownership and which objects move in a per-schema ownership transfer.

An *ownership key* (schema_name, owner_name) covers a role's relations in a schema, every overload
of each function it owns there, and their indexes and TOAST tables. Objects that always transfer
together form a *bundle*. Ownership keys are joined to bundles rather than to objects, which avoids
a many-to-many join explosion when a function name has many owners and many overloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.objects import (
    FOREIGN_TABLE,
    FUNCTION,
    MOVABLE_RELATIONS,
    SCHEMA,
    is_kind,
)
from rollbook.operators.joins import skew_join, with_shuffle_hint

OWNERSHIP_KEY = ["schema_name", "owner_name"]


def get_schema_owners(catalog: DataFrame) -> DataFrame:
    """Return (schema_name, schema_exists, schema_owner), with a null owner if rows conflict."""
    min_owner = F.min("owner_name")
    max_owner = F.max("owner_name")
    owner = F.when(min_owner == max_owner, min_owner).alias("schema_owner")
    schemas = catalog.filter(is_kind(SCHEMA)).groupBy("schema_name").agg(owner)
    return schemas.withColumn("schema_exists", F.lit(True))


def schema_is_taken(role_col: str) -> Column:
    """Check whether the schema exists with another owner. Requires a join to ``get_schema_owners``."""
    is_owner = F.col("schema_owner").eqNullSafe(F.col(role_col))
    return F.col("schema_exists").isNotNull() & ~is_owner


def find_blocked_ownership_keys(catalog: DataFrame) -> DataFrame:
    """The holdings that cannot move because a foreign table lies beside them."""
    return catalog.filter(is_kind(FOREIGN_TABLE)).select(*OWNERSHIP_KEY)


def count_owned_objects(catalog: DataFrame, ownership_keys: DataFrame) -> DataFrame:
    """Return (schema_name, owner_name, object_count) for each given key that has objects."""
    object_counts = (
        _get_bundles_by_object(catalog)
        .groupBy("bundles")
        .agg(F.count("*").alias("objects"))
    )
    owned_bundles = _get_owned_bundles(
        catalog, ownership_keys.select(*OWNERSHIP_KEY).distinct()
    )
    return (
        owned_bundles.join(
            with_shuffle_hint(object_counts.withColumn("bundle", F.explode("bundles"))),
            "bundle",
        )
        .select(*OWNERSHIP_KEY, "bundles", "objects")
        .distinct()
        .groupBy(*OWNERSHIP_KEY)
        .agg(F.sum("objects").alias("object_count"))
    )


def resolve_object_transfers(catalog: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return (object_id, request_id, new_owner) for each object affected by a transfer.

    ``transfers`` has (schema_name, owner_name, request_id, new_owner). If several transfers affect
    the same object, the earliest request takes precedence.
    """
    earliest_transfer = F.min("transfer").alias("transfer")
    candidates = transfers.select(
        *OWNERSHIP_KEY, F.struct("request_id", "new_owner").alias("transfer")
    )
    transfers_by_key = candidates.groupBy(*OWNERSHIP_KEY).agg(earliest_transfer)
    transfers_by_bundle = (
        _get_owned_bundles(catalog, transfers_by_key)
        .groupBy("bundle")
        .agg(earliest_transfer)
    )
    object_bundles = _get_bundles_by_object(catalog).select(
        "object_id", F.explode("bundles").alias("bundle")
    )
    object_transfers = skew_join(
        object_bundles, with_shuffle_hint(transfers_by_bundle), "bundle", "inner"
    )
    return (
        object_transfers.groupBy("object_id")
        .agg(earliest_transfer)
        .select("object_id", "transfer.*")
    )


def with_new_owners(
    catalog: DataFrame, transfers: DataFrame, on: str = "object_id"
) -> DataFrame:
    """Update catalog owners to the ``new_owner`` in ``transfers``, which must be unique by ``on``."""
    joined = skew_join(catalog, transfers.select(on, "new_owner"), on)
    owner = F.coalesce("new_owner", "owner_name")
    return joined.withColumn("owner_name", owner).select(*catalog.columns)


def bundle() -> Column:
    """Return a catalog row's direct bundle key, or null if it can only inherit one from a parent."""
    name = F.when(is_kind(FUNCTION), F.col("object_name")).otherwise(
        F.col("owner_name")
    )
    key = F.struct(
        "schema_name", is_kind(FUNCTION).alias("is_function"), name.alias("name")
    )
    return F.when(is_kind(FUNCTION, *MOVABLE_RELATIONS), key)


def _get_owned_bundles(catalog: DataFrame, ownership_keys: DataFrame) -> DataFrame:
    owned_bundles = catalog.select(*OWNERSHIP_KEY, bundle().alias("bundle")).filter(
        F.col("bundle").isNotNull()
    )
    return skew_join(
        owned_bundles.distinct(),
        with_shuffle_hint(ownership_keys),
        OWNERSHIP_KEY,
        "inner",
    )


def _get_bundles_by_object(catalog: DataFrame) -> DataFrame:
    direct_bundles = catalog.select("object_id", bundle().alias("bundle")).filter(
        F.col("bundle").isNotNull()
    )
    parent_bundles = direct_bundles.withColumnRenamed("object_id", "parent_id")
    inherited_bundles = catalog.join(
        with_shuffle_hint(parent_bundles), "parent_id"
    ).select("object_id", "bundle")
    # An object has at most two bundles: its own and its parent's.
    bundles = F.array_distinct(F.array(F.min("bundle"), F.max("bundle")))
    return (
        direct_bundles.unionByName(inherited_bundles)
        .groupBy("object_id")
        .agg(bundles.alias("bundles"))
    )
