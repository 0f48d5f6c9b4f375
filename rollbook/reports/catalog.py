"""Reports on catalog objects and their owners. Name arguments are normalized as identifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import map_value
from rollbook.functions.names import normalize_identifier, matches_name_filter
from rollbook.functions.objects import (
    FOREIGN_TABLE,
    SCHEMA,
    TABLE,
    VIEW,
    format_data_type,
    is_kind,
    kind_name,
)
from rollbook.operators.joins import flag_matches
from rollbook.plans.membership import get_registered_users
from rollbook.reports.common import read_students, filter_to_students, sort_if_requested
from rollbook.sources.warehouse import Warehouse

# SQL standard table type for each relation kind.
_STANDARD_TABLE_TYPES = {
    TABLE: "BASE TABLE",
    VIEW: "VIEW",
    FOREIGN_TABLE: "FOREIGN TABLE",
}


def student_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List student-owned tables and views in any schema, ordered by user, schema and name."""
    warehouse = Warehouse(spark, data_dir)
    tables = filter_to_students(warehouse, _tables_by_owner(warehouse))
    return tables.orderBy("user_name", "schema_name", "table_name")


def student_table_count(
    spark: SparkSession, data_dir: str, *, sort: bool = False
) -> DataFrame:
    """Count tables and views per student who owns any, ordered by name if ``sort`` is set."""
    warehouse = Warehouse(spark, data_dir)
    counts = (
        _tables_by_owner(warehouse)
        .groupBy("user_name")
        .agg(F.count("*").alias("table_count"))
    )
    return sort_if_requested(sort, filter_to_students(warehouse, counts), "user_name")


def list_tables(
    spark: SparkSession, data_dir: str, *, schema: str | None = None
) -> DataFrame:
    """List the tables and views in each user's private schema, regardless of owner.

    With ``schema``, list that schema instead; ``user_name`` is null if it is not a user's schema.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = warehouse.read("catalog_object").filter(
        is_kind(*_STANDARD_TABLE_TYPES) & matches_name_filter("schema_name", schema)
    )
    users = get_registered_users(warehouse.read("role_base"))
    return tables.join(
        users, "schema_name", "inner" if schema is None else "left"
    ).select(
        "user_name",
        "schema_name",
        F.col("object_name").alias("table_name"),
        map_value("kind_code", _STANDARD_TABLE_TYPES).alias("table_type"),
    )


def describe_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Describe table and view columns, optionally filtered by ``schema`` and ``table``."""
    columns = Warehouse(spark, data_dir).read("catalog_column")
    return columns.filter(
        matches_name_filter("schema_name", schema)
        & matches_name_filter("table_name", table)
    ).select(
        "schema_name",
        "table_name",
        "column_name",
        "ordinal_position",
        format_data_type("data_type", "char_len").alias("column_type"),
    )


def is_column_defined(
    spark: SparkSession, data_dir: str, *, wanted: Sequence[tuple[str, str]]
) -> DataFrame:
    """Check each student's schema for the (table, column) pairs required by an assignment."""
    warehouse = Warehouse(spark, data_dir)
    pairs = F.array(
        *(
            F.struct(
                normalize_identifier(F.lit(table)), normalize_identifier(F.lit(column))
            )
            for table, column in wanted
        )
    )
    pairs = F.array_distinct(
        pairs.cast("array<struct<table_name: string, column_name: string>>")
    )
    expected = read_students(warehouse).select(
        "user_name", "schema_name", F.inline(pairs)
    )
    existing = (
        warehouse.read("catalog_column")
        .filter(
            F.col("table_name").isin(
                *(normalize_identifier(F.lit(table)) for table, _ in wanted)
            )
        )
        .filter(
            F.col("column_name").isin(
                *(normalize_identifier(F.lit(column)) for _, column in wanted)
            )
        )
        .select("schema_name", "table_name", "column_name")
    )
    flagged = flag_matches(expected, existing, "is_defined")
    return flagged.select("user_name", "table_name", "column_name", "is_defined")


def owned_objects(
    spark: SparkSession, data_dir: str, *, role: str | None = None
) -> DataFrame:
    """List the relations and functions owned by server roles, optionally filtered by ``role``."""
    warehouse = Warehouse(spark, data_dir)
    owners = warehouse.read("server_role").selectExpr("role_name AS owner_name")
    objects = warehouse.read("catalog_object").filter(
        matches_name_filter("owner_name", role)
    )
    return _object_inventory(objects.join(owners, "owner_name", "left_semi"))


def orphan_objects(
    spark: SparkSession, data_dir: str, *, group: str | None = None
) -> DataFrame:
    """Find objects owned directly by the instructor or DB manager group; they block uninstalling.

    ``group`` filters by its first letter: ``i`` for instructors, ``d`` for DB managers.
    """
    groups = {"i": settings.INSTRUCTOR_GROUP, "d": settings.DBMANAGER_GROUP}
    owners = [
        name
        for prefix, name in groups.items()
        if group is None or group[:1].lower() == prefix
    ]
    if not owners:
        raise ValueError(f"group must start with i or d, got {group!r}")
    catalog = Warehouse(spark, data_dir).read("catalog_object")
    return _object_inventory(catalog.filter(F.col("owner_name").isin(owners)))


def _object_inventory(objects: DataFrame) -> DataFrame:
    return objects.filter(~is_kind(SCHEMA)).select(
        "object_id",
        "owner_name",
        "object_name",
        "schema_name",
        kind_name("kind_code").alias("kind_name"),
    )


def _tables_by_owner(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read("catalog_object")
        .filter(is_kind(TABLE, VIEW))
        .select(
            F.col("owner_name").alias("user_name"),
            "schema_name",
            F.col("object_name").alias("table_name"),
            map_value("kind_code", {TABLE: "TABLE", VIEW: "VIEW"}).alias("table_type"),
        )
        .distinct()
    )
