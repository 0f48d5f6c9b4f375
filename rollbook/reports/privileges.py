"""Reports on effective object privileges and private tables exposed to outside users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true, coalesce_zero
from rollbook.functions.names import matches_name_filter
from rollbook.functions.objects import MATERIALIZED_VIEW, VIEW, is_kind, kind_name
from rollbook.operators.graph import Graph
from rollbook.operators.joins import (
    flag_matches,
    skew_join,
    semi_join,
    intersect_set_pairs,
    union_all,
)
from rollbook.plans.membership import get_registered_users, get_transitive_roles
from rollbook.plans.privileges import (
    ALL,
    QUERYABLE_KINDS,
    ROLE_PAIR,
    SELECT,
    SUPERUSERS,
    Privileges,
    get_role_pair_users,
    get_effective_roles,
)
from rollbook.plans.requests import parse_grants, parse_revocations
from rollbook.settings import INSTRUCTOR_GROUP, PUBLIC_SCHEMA
from rollbook.sources import queue
from rollbook.sources.scratch import materialize, materialize_all
from rollbook.sources.warehouse import Warehouse

_EXPOSURE_KEY = ["schema_name", *ROLE_PAIR]
_EDGE_COLUMNS = ["source", "target"]


def effective_object_privileges(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    hand_grants: bool = False,
) -> DataFrame:
    """Compute users' effective privileges on every table, view, sequence, function and type.

    Each row means that users with both ``object_role`` and ``schema_role`` have ``privilege`` on
    the object. Rows with no such user are omitted; ``user_count`` counts these users, and
    ``effective_roles`` identifies them. ``is_owner`` flags the owner's privilege.
    ``ending_request_id`` is the first pending request that would revoke either role from any of
    these users.

    If ``user`` is given, return all privileges of that user only. ``hand_grants`` includes the
    manual grants in ``object_grant``. See ``user_privileges`` for per-user rows for many users.
    """
    warehouse = Warehouse(spark, data_dir)
    privileges = Privileges(warehouse, hand_grants)
    role_pair_privileges = materialize(privileges.by_role_pair())
    role_pair_users = get_role_pair_users(
        role_pair_privileges,
        privileges.holders.filter(matches_name_filter("user_name", user)),
    )
    user_counts = (
        _with_revoking_request(role_pair_users, warehouse)
        .groupBy(*ROLE_PAIR)
        .agg(
            F.count("*").alias("user_count"),
            F.min("ending_at").alias("ending_request_id"),
        )
    )
    return skew_join(role_pair_privileges, user_counts, ROLE_PAIR, "inner").select(
        "object_id",
        "schema_name",
        "object_name",
        kind_name("kind_code").alias("kind_name"),
        *ROLE_PAIR,
        "privilege",
        (F.col("object_role") == F.col("owner_name")).alias("is_owner"),
        "user_count",
        "ending_request_id",
    )


def user_privileges(
    warehouse: Warehouse, users: DataFrame, hand_grants: bool = False
) -> DataFrame:
    """Return (user_name, object_id, privilege) for all privileges of the users in ``user_name``."""
    privileges = Privileges(warehouse, hand_grants)
    role_pair_privileges = materialize(privileges.by_role_pair())
    role_pair_users = get_role_pair_users(
        role_pair_privileges, semi_join(privileges.holders, users.select("user_name"))
    )
    return (
        role_pair_privileges.join(role_pair_users, ROLE_PAIR)
        .select("user_name", "object_id", "privilege")
        .distinct()
    )


def effective_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's effective roles, for mapping role-level privileges to users.

    These include granted roles, the user's own role, ``public``, and ``pg_superuser`` for
    superusers.
    """
    warehouse = Warehouse(spark, data_dir)
    users = get_registered_users(warehouse.read("role_base")).select("user_name")
    user_roles = get_effective_roles(
        warehouse, get_transitive_roles(warehouse.read("role_edge"), users), users
    )
    return user_roles.withColumnRenamed("role", "role_name")


def exposed_private_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables in private and team schemas that outsiders can read, and the roles that allow it.

    Outsiders are users with no access to the schema according to ``access_matrix``. They read the
    table ``object_id`` through ``via_id``: the table itself, or a view ``depth`` hops away, since
    views run with their owner's privileges. ``outsider_count`` counts the outsiders who hold both
    roles of a read privilege on ``via_id``, including manual grants.
    """
    warehouse = Warehouse(spark, data_dir)
    privileges = Privileges(warehouse, hand_grants=True)
    role_base = warehouse.read("role_base")
    relations = warehouse.read("catalog_object").filter(is_kind(*QUERYABLE_KINDS))
    schemas = role_base.select("schema_name").filter(
        F.col("schema_name") != PUBLIC_SCHEMA
    )
    supervised_schemas = privileges.supervised.select("schema_name")
    schemas = flag_matches(schemas.distinct(), supervised_schemas, "is_supervised")
    private_relations = skew_join(
        relations.select("object_id", "schema_name"), schemas, "schema_name", "inner"
    )
    view_graph = Graph(_view_exposure_edges(relations, privileges))
    reachable_relations = view_graph.reachable(
        private_relations.withColumn("node", F.col("object_id"))
    )
    access_paths = materialize(
        _candidate_access_paths(reachable_relations, role_base, privileges)
    )
    exposures = _outsider_counts(access_paths, role_base, privileges).filter(
        F.col("outsider_count") > 0
    )
    return skew_join(access_paths, exposures, _EXPOSURE_KEY, "inner").selectExpr(
        "object_id", "node AS via_id", *ROLE_PAIR, "depth", "outsider_count"
    )


def _view_exposure_edges(relations: DataFrame, privileges: Privileges) -> DataFrame:
    """Build edges from each relation to the dependent views whose owners can read it.

    Owners can always read their own relations, so roles are checked only when the owners differ.
    """
    views = relations.filter(is_kind(VIEW, MATERIALIZED_VIEW))
    join_keys = ["schema_name", "object_name"]
    view_references = views.select(
        F.col("object_id").alias("target"), "owner_name", F.inline("depends_on")
    )
    sources = relations.selectExpr(
        "object_id AS source", "owner_name AS source_owner", *join_keys
    )
    has_same_owner = is_true(F.col("owner_name") == F.col("source_owner")).alias(
        "is_own"
    )
    dependencies = materialize(
        view_references.join(sources, join_keys).select(
            *_EDGE_COLUMNS, "owner_name", has_same_owner
        )
    )
    # The joins drop nulls anyway; filtering them here lets the join branches share one scan.
    cross_owner_edges = dependencies.filter(
        "NOT is_own AND source IS NOT NULL AND owner_name IS NOT NULL"
    )
    source_ids = cross_owner_edges.select("source").distinct()
    read_privileges = privileges.on_objects.filter(F.col("privilege").isin(SELECT, ALL))
    reader_roles = semi_join(
        read_privileges.selectExpr("object_id AS source", "object_role AS role"),
        source_ids,
    )
    reader_roles, owner_roles = materialize_all(
        reader_roles.union(source_ids.withColumn("role", F.lit(SUPERUSERS))),
        privileges.roles_of(cross_owner_edges.select("owner_name").distinct()),
    )
    authorized_edges = intersect_set_pairs(
        cross_owner_edges, reader_roles, owner_roles, "role"
    )
    return materialize(
        union_all(dependencies.filter("is_own"), authorized_edges)
        .select(*_EDGE_COLUMNS)
        .distinct()
    )


def _candidate_access_paths(
    reachable_relations: DataFrame, role_base: DataFrame, privileges: Privileges
) -> DataFrame:
    """Return each relation with the role pairs that might let an outsider read its ``node``.

    Most privileges belong to roles held only by insiders. Filtering them out first limits the
    fan-out of the join to the roles with access to the schema.
    """
    held_roles = materialize(_held_roles(role_base, privileges))
    is_read_privilege = is_kind(*QUERYABLE_KINDS) & F.col("privilege").isin(SELECT, ALL)
    reader_roles = privileges.on_objects.filter(is_read_privilege).selectExpr(
        "object_id AS node", "schema_name", "owner_name", "object_role"
    )
    candidate_privileges = (
        skew_join(
            reader_roles,
            held_roles.withColumnRenamed("role", "object_role"),
            "object_role",
        )
        .join(
            reachable_relations.withColumnRenamed("schema_name", "private_schema"),
            "node",
        )
        .withColumn("is_open", _may_admit_outsiders("object_role"))
        .filter("is_open OR object_role = owner_name")
        .drop("is_held", "home")
    )
    role_pairs = privileges.by_role_pair(
        materialize(candidate_privileges), only_if=F.col("is_open")
    )
    return (
        skew_join(
            role_pairs,
            held_roles.withColumnRenamed("role", "schema_role"),
            "schema_role",
            "inner",
        )
        .filter(_may_admit_outsiders("schema_role"))
        .withColumn("schema_name", F.col("private_schema"))
        .select("object_id", "node", "depth", *_EXPOSURE_KEY, "is_supervised")
    )


def _held_roles(role_base: DataFrame, privileges: Privileges) -> DataFrame:
    """Return each ``role`` held by a user; ``home`` is its schema if all holders are insiders."""
    holders_by_role = privileges.holders.groupBy("role")
    held_roles = holders_by_role.agg(
        F.bool_and(F.col("role") == F.col("user_name")).alias("is_personal")
    )
    home_schema = F.min(
        F.when(F.col("is_team") | F.col("is_personal"), F.col("schema_name"))
    )
    role_details = held_roles.join(
        role_base.withColumnRenamed("role_name", "role"), "role", "left"
    )
    return role_details.groupBy("role").agg(
        home_schema.alias("home"), F.lit(True).alias("is_held")
    )


def _may_admit_outsiders(role_col: str) -> Column:
    """Check whether an outsider of ``private_schema`` might hold the role.

    Requires a prior join to ``_held_roles``.
    """
    is_supervisor = (F.col(role_col) == INSTRUCTOR_GROUP) & F.col("is_supervised")
    return (
        is_true("is_held")
        & ~is_true(F.col("home") == F.col("private_schema"))
        & ~is_supervisor
    )


def _outsider_counts(
    ways: DataFrame, role_base: DataFrame, privileges: Privileges
) -> DataFrame:
    """Count outsiders per schema and role pair for the access paths in ``ways``.

    Nearly every user may be an outsider, so the count is computed as all holders minus insiders.
    """
    instructors = privileges.holders.filter(F.col("role") == INSTRUCTOR_GROUP).select(
        "user_name"
    )
    # Count instructors separately from other users, and only for schemas they do not supervise.
    instructor_flags = F.when(F.col("is_supervised"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    exposure_keys = ways.select(*_EXPOSURE_KEY, "is_supervised").distinct()
    exposure_keys, schema_members = materialize_all(
        exposure_keys.select(
            *_EXPOSURE_KEY, F.explode(instructor_flags).alias("teaches")
        ),
        _schema_members(role_base, privileges),
    )
    role_pair_users = get_role_pair_users(exposure_keys, privileges.holders)
    role_pair_users = materialize(flag_matches(role_pair_users, instructors, "teaches"))
    group_keys = [*ROLE_PAIR, "teaches"]
    holder_counts = role_pair_users.groupBy(*group_keys).agg(
        F.count("*").alias("holders")
    )
    counts = union_all(
        skew_join(exposure_keys, holder_counts, group_keys, "inner"),
        intersect_set_pairs(
            exposure_keys, role_pair_users, schema_members, "user_name"
        ).withColumn("inside", F.lit(1)),
    )
    outsider_count = F.sum("holders") - coalesce_zero(F.sum("inside"))
    return counts.groupBy(*_EXPOSURE_KEY).agg(outsider_count.alias("outsider_count"))


def _schema_members(role_base: DataFrame, privileges: Privileges) -> DataFrame:
    """Return (schema_name, user_name) for each user's personal schema and team schemas."""
    role_schemas = role_base.selectExpr("role_name AS role", "is_team", "schema_name")
    members = privileges.holders.join(role_schemas, "role").filter(
        "is_team OR role = user_name"
    )
    return members.select("schema_name", "user_name").distinct()


def _with_revoking_request(
    role_pair_users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    team_removals = parse_grants(queue.read_pending(warehouse, "remove_from_team"))
    revocations = team_removals.union(
        parse_revocations(queue.read_pending(warehouse, "revoke"))
    )
    first_revocations = revocations.groupBy("member_name", "granted_name").agg(
        F.min("request_id")
    )
    for role_col in ROLE_PAIR:
        join_keys = ["user_name", role_col]
        role_pair_users = skew_join(
            role_pair_users,
            first_revocations.toDF(*join_keys, f"{role_col}_lost_at"),
            join_keys,
        )
    return role_pair_users.withColumn(
        "ending_at", F.least(*(f"{role_col}_lost_at" for role_col in ROLE_PAIR))
    )
