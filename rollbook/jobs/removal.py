"""Jobs that drop users and teams and reassign or drop the objects they own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import coalesce_zero
from rollbook.functions.names import is_group_name
from rollbook.functions.objects import DROP, DROP_CASCADE
from rollbook.operators.graph import find_terminal_nodes
from rollbook.operators.joins import (
    flag_matches,
    skew_join,
    semi_join,
    with_shuffle_hint,
    with_group_min,
)
from rollbook.plans.dependencies import dependents, need_graph, owners_depended_on
from rollbook.plans.membership import (
    build_grant_graph,
    get_group_members,
    get_registered_students,
)
from rollbook.plans.ownership import with_new_owners
from rollbook.plans.requests import (
    DROPPED,
    UNRECORDED,
    drop_status,
    parse_drop_requests,
)
from rollbook.plans.standing import with_role_flag
from rollbook.session import run_concurrently
from rollbook.sources import queue
from rollbook.sources.scratch import materialize, materialize_with_metrics
from rollbook.sources.warehouse import Warehouse


def drop_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process pending requests to drop users and teams, and return each request's outcome.

    A role's objects are left unchanged (``as_is``), reassigned (``assign``, ``xfer``), or dropped
    with their dependents (``drop_c``). ``drop`` is rejected as ``has_dependents`` unless it affects
    only the role's own objects. A rejected request changes nothing. Objects reassigned to a role
    that another request removes from the server are recorded in ``stranded_object``.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    outcomes = _validate_queued_drops(store)
    apply_drops(store, outcomes)
    queue.record(store, outcomes)
    store.commit()
    return outcomes.select(
        "request_id", "role_name", "disposition", "new_owner", "status"
    )


def drop_reassign_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply only the drops that reassign objects, and return every object's final owner.

    Objects are reassigned again if their new owner is dropped later. No objects are deleted, and
    all other drop requests stay in the queue.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    catalog = store.read("catalog_object")
    reassignments = (
        _validate_queued_drops(store)
        .filter(F.col("status") == DROPPED)
        .dropna(subset="new_owner")
    )
    final_owners = materialize(resolve_final_owners(reassignments))
    _unregister(store, reassignments, reassignments)
    store.replace(
        "catalog_object", with_new_owners(catalog, final_owners, on="owner_name")
    )
    queue.record(store, reassignments)
    store.commit()
    return catalog.join(final_owners, "owner_name", "left").select(
        "object_id",
        F.col("owner_name").alias("old_owner"),
        F.coalesce("new_owner", "owner_name").alias("new_owner"),
        coalesce_zero("moves").cast("int").alias("moves"),
    )


def drop_owned_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the owned objects and their dependents for each role whose objects are to be dropped.

    ``depth`` is 0 for the role's own objects. Deeper objects may belong to other roles and are
    removed only by a cascading drop. No tables are modified.
    """
    store = Warehouse(spark, data_dir)
    catalog = store.read("catalog_object")
    drops = parse_drop_requests(queue.read_pending(store, "drop"))
    roles = drops.filter(F.col("disposition").isin(DROP, DROP_CASCADE)).select(
        "role_name"
    )
    owned_objects = semi_join(
        catalog.withColumn("role_name", F.col("owner_name")), roles
    )
    affected_objects = dependents(need_graph(catalog), owned_objects, "role_name").join(
        catalog, "object_id"
    )
    return affected_objects.select("role_name", "object_id", "owner_name", "depth")


def drop_all_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    disposition: str = "assign",
    new_owner: str | None = None,
    drop_from_server: bool = False,
    ok_if_member: bool = True,
) -> DataFrame:
    """Drop all students at the end of term, by default reassigning their objects to ``new_owner``.

    Each student is validated as an individual drop. If any is rejected, nothing changes and a
    ValueError gives the reason. Students who no longer exist on the server are only unregistered.
    ``still_in_group`` flags those who remain in a group through another grant and can still connect.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    role_edge = store.read("role_edge")
    catalog = store.read("catalog_object")
    students = get_registered_students(store.read("role_base"), role_edge)
    students = students.selectExpr("user_name AS role_name", "schema_name")
    drops = build_drop_requests(
        students, "student", disposition, new_owner, drop_from_server, ok_if_member
    )
    outcomes = _require_all_allowed(validate_drops(store, drops))
    apply_drops(store, outcomes)
    store.commit()

    direct_grants = with_shuffle_hint(
        role_edge.filter(F.col("granted_name") == settings.STUDENT_GROUP)
    )
    report = students.join(with_shuffle_hint(outcomes), "role_name")
    report = flag_matches(
        report, direct_grants.selectExpr("member_name AS role_name"), "is_direct"
    )
    remaining_members = get_group_members(store.read("role_edge")).selectExpr(
        "member_name AS role_name"
    )
    report = flag_matches(
        report, with_shuffle_hint(remaining_members), "still_in_group"
    )
    return with_reassigned_object_count(report, catalog).select(
        F.col("role_name").alias("user_name"),
        "schema_name",
        ((F.col("status") == DROPPED) & F.col("is_direct")).alias("grant_revoked"),
        F.col("objects_handed").alias("objects_moved"),
        "still_in_group",
    )


def drop_all_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    disposition: str = DROP_CASCADE,
    new_owner: str | None = None,
    drop_from_server: bool = False,
    ok_if_member: bool = True,
) -> DataFrame:
    """Drop all teams at the end of term, by default cascading to their objects and dependents.

    Each team is validated as an individual drop. If any is rejected, nothing changes and a
    ValueError gives the reason. The same disposition applies to the remaining objects of teams
    that no longer exist on the server. Returns the updated catalog.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    teams = store.read("role_base").filter("is_team")
    drops = build_drop_requests(
        teams, "team", disposition, new_owner, drop_from_server, ok_if_member
    )
    enriched = _with_validation_columns(store, drops).withColumn(
        "is_defined", F.lit(True)
    )
    outcomes = enriched.select(*drops.columns, drop_status().alias("status"))
    apply_drops(store, _require_all_allowed(outcomes))
    store.commit()
    remaining_objects = store.read("catalog_object")
    return remaining_objects.select(
        "object_id", "schema_name", "object_name", "kind_code", "owner_name"
    )


def build_drop_requests(
    roles: DataFrame,
    role_kind: str,
    disposition: str,
    new_owner: str | None,
    drop_from_server: bool,
    ok_if_member: bool,
) -> DataFrame:
    """Parse raw arguments into one drop per stored ``role_name``, all sharing one request ID."""
    arguments = {
        "request_id": 0,
        # The application may not own objects, so a reassignment without a new owner is rejected.
        "requested_by": settings.ADMIN_ROLE,
        "role_kind": role_kind,
        "disposition": disposition,
        "target_name": F.lit(new_owner).cast("string"),
        "drop_from_server": drop_from_server,
        "ok_if_member": ok_if_member,
        "role_name": F.format_string('"%s"', "role_name"),
    }
    return parse_drop_requests(
        roles.select(*(F.lit(v).alias(name) for name, v in arguments.items()))
    )


def validate_drops(store: Warehouse, drops: DataFrame) -> DataFrame:
    """Validate each parsed drop independently of the others and add its ``status``."""
    return _with_validation_columns(store, drops).select(
        *drops.columns, drop_status().alias("status")
    )


def apply_drops(store: Warehouse, outcomes: DataFrame) -> None:
    """Stage the role, grant and object changes for the drops that passed validation."""
    catalog = store.read("catalog_object")
    dropped = outcomes.filter(F.col("status") == DROPPED)
    _unregister(
        store, outcomes.filter(F.col("status").isin(DROPPED, UNRECORDED)), dropped
    )

    def get_remaining_objects() -> DataFrame:
        owners = dropped.filter(F.col("disposition").isin(DROP, DROP_CASCADE)).select(
            "role_name"
        )
        if owners.isEmpty():
            return catalog
        dropped_objects = dependents(
            need_graph(catalog), semi_join(catalog, owners.toDF("owner_name"))
        )
        return catalog.join(dropped_objects, "object_id", "left_anti")

    def get_final_owners() -> DataFrame:
        return materialize(resolve_final_owners(dropped.dropna(subset="new_owner")))

    remaining, final_owners = run_concurrently(
        store.spark, (get_remaining_objects, get_final_owners)
    )
    store.replace(
        "catalog_object",
        with_new_owners(remaining, with_shuffle_hint(final_owners), on="owner_name"),
    )
    deleted_roles = dropped.filter("drop_from_server").selectExpr(
        "role_name AS new_owner", "request_id"
    )
    orphaned = final_owners.join(with_shuffle_hint(deleted_roles), "new_owner")
    store.append(
        "stranded_object",
        skew_join(remaining, with_shuffle_hint(orphaned), "owner_name", "inner"),
    )


def with_reassigned_object_count(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``objects_handed``, the number of the role's objects each validated drop reassigns."""
    owned_counts = catalog.groupBy(F.col("owner_name").alias("role_name")).count()
    is_reassignment = (F.col("status") == DROPPED) & F.col("new_owner").isNotNull()
    reassigned_count = coalesce_zero(F.when(is_reassignment, F.col("count"))).alias(
        "objects_handed"
    )
    return outcomes.join(with_shuffle_hint(owned_counts), "role_name", "left").select(
        *outcomes.columns, reassigned_count
    )


def resolve_final_owners(dropped: DataFrame) -> DataFrame:
    """Follow reassignment chains to find the final owner of each dropped role's original objects.

    Returns the role as ``owner_name``, the ``new_owner`` at the end of its chain, and the number
    of ownership changes as ``moves``.
    """
    new_owner_drops = dropped.selectExpr(
        "role_name AS new_owner", "request_id AS heir_dropped_at"
    )
    is_dropped_later = F.col("heir_dropped_at") > F.col("request_id")
    edges = dropped.join(
        with_shuffle_hint(new_owner_drops), "new_owner", "left"
    ).select(
        F.col("role_name").alias("node"),
        F.when(is_dropped_later, F.col("new_owner")).alias("next"),
    )
    last_drops = dropped.selectExpr("role_name AS last", "new_owner")
    transfer_count = F.col("steps") + (F.col("new_owner") != F.col("last")).cast("int")
    terminal_nodes = find_terminal_nodes(edges).join(
        with_shuffle_hint(last_drops), "last"
    )
    return terminal_nodes.select(
        F.col("node").alias("owner_name"), "new_owner", transfer_count.alias("moves")
    )


def _validate_queued_drops(store: Warehouse) -> DataFrame:
    """Validate queued drops, marking any after a role's first successful drop as ``not_known``."""
    drops = parse_drop_requests(queue.read_pending(store, "drop"))
    validated = materialize(validate_drops(store, drops))
    is_successful = F.col("status").isin(DROPPED, UNRECORDED)
    with_first_drop = with_group_min(
        validated, ["role_name"], "request_id", "gone_at", among=is_successful
    )
    status = F.when(F.col("request_id") > F.col("gone_at"), "not_known").otherwise(
        F.col("status")
    )
    return materialize(with_first_drop.select(*drops.columns, status.alias("status")))


def _require_all_allowed(outcomes: DataFrame) -> DataFrame:
    is_rejected = ~F.col("status").isin(DROPPED, UNRECORDED)
    reason = F.when(is_rejected, F.concat_ws(": ", "role_name", "status"))
    materialized, metrics = materialize_with_metrics(
        outcomes, refused=F.count(reason), first=F.min(reason)
    )
    if metrics["refused"]:
        raise ValueError(
            f"{metrics['refused']} roles cannot be dropped, such as {metrics['first']}"
        )
    return materialized


def _with_validation_columns(store: Warehouse, drops: DataFrame) -> DataFrame:
    server_role = store.read("server_role")
    enriched = with_role_flag(drops, "role_name", store.read("role_base"), "is_known")
    enriched = with_role_flag(enriched, "role_name", server_role, "is_defined")
    enriched = with_role_flag(enriched, "new_owner", server_role, "owner_is_defined")
    non_cascade_owners = drops.filter(F.col("disposition") == DROP).selectExpr(
        "role_name AS owner_name"
    )
    owners_with_dependents = owners_depended_on(
        with_shuffle_hint(store.read("catalog_object")), non_cascade_owners
    )
    enriched = flag_matches(
        enriched, owners_with_dependents.toDF("role_name"), "is_needed"
    )
    drops_to_check = drops.filter(~F.col("ok_if_member"))
    if drops_to_check.isEmpty():
        return enriched.withColumn("stays_in_group", F.lit(False))
    return _with_retained_membership(enriched, drops_to_check, store.read("role_edge"))


def _with_retained_membership(
    drops: DataFrame, drops_to_check: DataFrame, role_edge: DataFrame
) -> DataFrame:
    """Flag roles in ``drops_to_check`` that remain in a group without their role kind's grant."""
    drop_key = F.struct("role_name", "group_name").alias("case")
    start_nodes = (
        drops_to_check.select(drop_key, F.col("role_name").alias("member_name"))
        .distinct()
        .join(with_shuffle_hint(role_edge), "member_name")
        .filter(~F.col("granted_name").eqNullSafe(F.col("case.group_name")))
        .selectExpr("case", "granted_name AS node")
    )
    # Exclude the role itself so that a cycle cannot traverse the revoked grant.
    is_other_role = F.col("node") != F.col("case.role_name")
    reachable_roles = build_grant_graph(role_edge).reachable(
        start_nodes, only_if=is_other_role
    )
    retained_members = reachable_roles.filter(is_group_name("node")).select("case")
    return flag_matches(
        drops.select("*", drop_key),
        with_shuffle_hint(retained_members),
        "stays_in_group",
    )


def _unregister(store: Warehouse, unregistered: DataFrame, dropped: DataFrame) -> None:
    """Remove roles from the registry, and ``dropped`` roles from their group or the server."""
    deleted_roles = dropped.filter("drop_from_server").select("role_name")
    group_grants = dropped.selectExpr(
        "role_name AS member_name", "group_name AS granted_name"
    )
    grants = store.read("role_edge")
    for revoked in (
        group_grants,
        deleted_roles.toDF("member_name"),
        deleted_roles.toDF("granted_name"),
    ):
        grants = grants.join(with_shuffle_hint(revoked), revoked.columns, "left_anti")
    store.replace("role_edge", grants)
    for table, removed in {
        "server_role": deleted_roles,
        "role_base": unregistered,
    }.items():
        store.replace(
            table,
            store.read(table).join(
                with_shuffle_hint(removed), "role_name", "left_anti"
            ),
        )
