"""User and team registration from requests or class rosters, and registry updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import first_matching_label, last_non_null, coalesce_zero
from rollbook.operators.joins import with_shuffle_hint
from rollbook.plans.enrolment import judge_registrations, new_schemas, with_accounts
from rollbook.plans.membership import get_group_members
from rollbook.plans.requests import (
    CREATED,
    UPDATED,
    edit_status,
    parse_edits,
    parse_registrations,
)
from rollbook.sources import queue
from rollbook.sources.roster import (
    STANDARD_LAYOUT,
    RosterLayout,
    read_roster_files,
    parse_roster_entries,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def register_request_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending registrations, record rejections and return each request's status.

    Valid requests stay in the queue for ``register_roles``.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    outcomes = judge_registrations(store, _read_pending_registrations(store))
    queue.reject_requests(
        store, outcomes.filter(~F.col("status").isin(CREATED, UPDATED))
    )
    store.commit()
    return outcomes.select("request_id", "role_name", "status")


def register_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ok_if_role_exists: bool = True,
    ok_if_schema_exists: bool = True,
) -> DataFrame:
    """Apply pending registrations and return the registry with each role's outcome.

    By default, a registration reuses a server role with the same name and a schema that role owns.
    Disabling the corresponding flag rejects it instead, as ``role_exists`` or ``schema_exists``.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    outcomes = judge_registrations(
        store,
        _read_pending_registrations(store),
        ok_if_role_exists,
        ok_if_schema_exists,
    )
    accepted = _register(store, outcomes)
    is_new = F.bool_or(F.col("status") == CREATED).alias("is_new")
    changed = with_shuffle_hint(accepted.groupBy("role_name").agg(is_new))
    outcome = first_matching_label(
        {CREATED: F.col("is_new"), UPDATED: ~F.col("is_new")}, "kept"
    )
    registry = store.read("role_base")
    return (
        registry.join(changed, "role_name", "left")
        .withColumn("outcome", outcome)
        .drop("is_new")
    )


def register_group_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending registrations and return all grants, flagging new group memberships."""
    store = Warehouse.for_job(spark, data_dir, output_dir)
    start_snapshot = store.snapshot
    old_grants = store.read("role_edge").distinct()
    _register(store, judge_registrations(store, _read_pending_registrations(store)))
    new_grants = store.read_added("role_edge", start_snapshot).withColumn(
        "is_new", F.lit(True)
    )
    return old_grants.withColumn("is_new", F.lit(False)).unionByName(new_grants)


def load_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roster_dir: str | None = None,
    layout: RosterLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Register students from the registrar's class rosters and return each row's status.

    Reads the CSV files in ``roster_dir`` if set, otherwise the ``roster`` table. ``layout`` defines
    the column mapping. If a student has multiple rows, the last one takes precedence.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    outcomes = validate_roster(store, roster_dir, layout)
    is_accepted = F.col("status").isin(CREATED, UPDATED)
    provision_roles(store, outcomes.filter(is_accepted))
    store.replace("rejected_roster_row", outcomes.filter(~is_accepted))
    store.commit()
    return outcomes.select("row_id", "user_name", "full_name", "extra_info", "status")


def validate_roster(
    store: Warehouse, roster_dir: str | None, layout: RosterLayout
) -> DataFrame:
    """Convert each roster row to a student registration and add its validation ``status``."""
    if roster_dir:
        roster = read_roster_files(store.spark, roster_dir, layout)
    else:
        roster = store.read("roster")
    registrations = parse_roster_entries(roster, layout).withColumns(
        {
            "request_id": F.col("row_id"),
            "role_name": F.col("user_name"),
            "schema_name": F.col("user_name"),
            "is_team": F.lit(False),
            "group_name": F.lit(settings.STUDENT_GROUP),
        }
    )
    return judge_registrations(store, registrations)


def edit_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending edits to ``full_name`` and ``extra_info`` and return the registry.

    A null leaves the existing value unchanged. No other fields are editable.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    registry = store.read("role_base")
    editable_columns = ("full_name", "extra_info")
    outcomes = materialize(
        parse_edits(queue.read_pending(store, "edit"))
        .join(
            registry.selectExpr("role_name", "is_team AS known_is_team"),
            "role_name",
            "left",
        )
        .withColumn("status", edit_status())
    )
    latest = F.struct(
        *(last_non_null(name, "request_id").alias(name) for name in editable_columns)
    )
    edits = (
        outcomes.filter(F.col("status") == "edited")
        .groupBy("role_name")
        .agg(latest.alias("new"), F.count("*").alias("edits_applied"))
    )
    edited = registry.join(edits, "role_name", "left").withColumns(
        {name: F.coalesce(F.col("new")[name], name) for name in editable_columns}
    )
    store.replace("role_base", edited)
    queue.record(store, outcomes)
    store.commit()
    return edited.select(
        *registry.columns, coalesce_zero("edits_applied").alias("edits_applied")
    )


def _read_pending_registrations(store: Warehouse) -> DataFrame:
    return parse_registrations(queue.read_pending(store, "create"))


def _register(store: Warehouse, outcomes: DataFrame) -> DataFrame:
    accepted = outcomes.filter(F.col("status").isin(CREATED, UPDATED))
    provision_roles(store, accepted)
    queue.record(store, outcomes)
    store.commit()
    return accepted


def provision_roles(store: Warehouse, accepted: DataFrame) -> None:
    """Upsert accepted roles into the registry and add missing server roles, schemas and grants."""
    record = F.struct("full_name", "is_team", "schema_name", "extra_info")
    roles = accepted.groupBy("role_name").agg(
        F.max_by(record, "request_id").alias("record")
    )
    unchanged = store.read("role_base").join(
        with_shuffle_hint(roles), "role_name", "left_anti"
    )
    store.replace(
        "role_base", unchanged.unionByName(roles.select("role_name", "record.*"))
    )
    store.replace("server_role", with_accounts(store.read("server_role"), accepted))
    store.append("catalog_object", new_schemas(accepted.filter("makes_schema")))
    grants = accepted.selectExpr(
        "role_name AS member_name", "group_name AS granted_name"
    )
    existing_grants = with_shuffle_hint(get_group_members(store.read("role_edge")))
    store.append(
        "role_edge",
        grants.distinct().join(existing_grants, grants.columns, "left_anti"),
    )
