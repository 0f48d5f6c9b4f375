"""Reports on role attributes, memberships, and drift between the registry and the server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import all_matching_labels, first_matching_label, is_true
from rollbook.functions.names import (
    normalize_identifier,
    is_blank,
    is_group_name,
    is_null_or_blank,
    matches_name_filter,
    is_too_long,
)
from rollbook.operators.joins import (
    flag_unique_key_matches,
    flag_matches,
    skew_join,
    with_shuffle_hint,
)
from rollbook.plans.membership import (
    get_group_members,
    get_transitive_roles,
    with_group_flags,
)
from rollbook.plans.ownership import schema_is_taken, get_schema_owners
from rollbook.plans.requests import parse_grants, team_validation_rules
from rollbook.plans.standing import GRANT_KEY, with_team_membership
from rollbook.sources import queue
from rollbook.sources.warehouse import Warehouse


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of role grants with shortest path lengths, minus self-pairs."""
    closure = get_transitive_roles(Warehouse(spark, data_dir).read("role_edge"))
    return closure.filter(F.col("member_name") != F.col("granted_name"))


def role_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every raw role name in the requests to the role it refers to."""
    warehouse = Warehouse(spark, data_dir)
    raw_names = warehouse.read("admin_request").select("role_name").dropna().distinct()
    return describe_names(
        raw_names, warehouse.read("role_base"), warehouse.read("role_edge")
    )


def describe_names(
    raw_names: DataFrame, role_base: DataFrame, role_edge: DataFrame
) -> DataFrame:
    """Return the normalized name, role kind flags and schema for a single column of raw names."""
    normalized_names = raw_names.toDF("typed_name").withColumn(
        "role_name", normalize_identifier("typed_name")
    )
    role_details = normalized_names.join(
        with_shuffle_hint(role_base), "role_name", "left"
    )
    flagged_roles = with_group_flags(role_details, role_edge, "role_name")
    is_user = is_true(~F.col("is_team"))
    group_flags = (F.col(f"in_{kind}") for kind in settings.ROLE_KINDS)
    return flagged_roles.select(
        "typed_name",
        F.col("role_name").alias("folded_name"),
        is_group_name("role_name").alias("is_group_name"),
        F.col("is_team").isNotNull().alias("is_known"),
        is_user.alias("is_user"),
        is_true("is_team").alias("is_team"),
        (is_user & F.col("in_student")).alias("is_student"),
        (is_user & F.col("in_instructor")).alias("is_instructor"),
        (is_user & F.col("in_dbmanager")).alias("is_dbmanager"),
        F.greatest(is_group_name("role_name"), *group_flags).alias("has_group_role"),
        "schema_name",
    )


def is_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the member already holds the role, for each pair in a pending grant request.

    Every server role counts as a member of itself.
    """
    warehouse = Warehouse(spark, data_dir)
    pairs = _requested_pairs(warehouse, "grant").select(*GRANT_KEY).distinct()
    memberships = get_transitive_roles(
        warehouse.read("role_edge"), pairs.select("member_name")
    ).select(*GRANT_KEY)
    self_memberships = warehouse.read("server_role").select("role_name", "role_name")
    return flag_matches(pairs, memberships.union(self_memberships), "is_member")


def is_team_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the student is currently in the team, for each pair in a pending team request.

    ``answer`` is ``not_student``, ``not_team``, ``member`` or ``not_member``.
    """
    warehouse = Warehouse(spark, data_dir)
    pairs = _requested_pairs(warehouse, "add_to_team", "remove_from_team")
    membership_rules = {**team_validation_rules(), "member": F.col("is_member")}
    return (
        with_team_membership(
            pairs, warehouse.read("role_base"), warehouse.read("role_edge")
        )
        .filter(~F.col("is_repeat"))
        .withColumn("answer", first_matching_label(membership_rules, "not_member"))
        .selectExpr(
            "member_name AS student_name", "granted_name AS team_name", "answer"
        )
    )


def schema_owner(
    spark: SparkSession, data_dir: str, *, role: str | None = None
) -> DataFrame:
    """Return each registered role's schema and its actual owner (null if the schema is missing)."""
    warehouse = Warehouse(spark, data_dir)
    registered_roles = warehouse.read("role_base").filter(
        matches_name_filter("role_name", role)
    )
    role_schemas = skew_join(
        registered_roles,
        get_schema_owners(warehouse.read("catalog_object")),
        "schema_name",
    )
    return role_schemas.selectExpr(
        "role_name", "schema_name", "schema_owner AS owner_name"
    )


def role_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which roles are superusers or can log in, create roles or create databases.

    Capabilities are not inherited, and a registered role missing from the server has none.
    """
    capabilities = ("is_superuser", "can_create_role", "can_create_db", "can_login")
    return _read_all_roles(Warehouse(spark, data_dir)).select(
        "role_name",
        "is_known",
        "is_defined",
        *(is_true(c).alias(c) for c in capabilities),
    )


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles whose registry record does not match the server's roles, grants or schemas.

    Drift occurs when the server is changed manually instead of through a request.
    """
    warehouse = Warehouse(spark, data_dir)
    group_members = get_group_members(warehouse.read("role_edge")).selectExpr(
        "member_name AS role_name"
    )
    roles = flag_matches(
        _read_all_roles(warehouse), with_shuffle_hint(group_members), "in_group"
    )
    roles = skew_join(
        roles,
        with_shuffle_hint(get_schema_owners(warehouse.read("catalog_object"))),
        "schema_name",
    )
    is_registered = F.col("is_known")
    in_group = F.col("in_group")
    can_login = F.col("can_login")
    drift_rules = {
        "cannot_login": ~F.col("is_team") & ~can_login,
        "foreign_schema_owner": schema_is_taken("role_name"),
        "no_group": is_registered & ~in_group,
        "no_schema": is_registered & F.col("schema_exists").isNull(),
        "no_server_role": ~F.col("is_defined"),
        "unregistered_member": ~is_registered & can_login & in_group,
    }
    role_findings = roles.select(
        "role_name",
        F.array_join(all_matching_labels(drift_rules), ", ").alias("findings"),
    )
    return role_findings.filter(F.col("findings") != "")


def registry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the registry and pending registrations against the registry's constraints.

    Run this before a bulk load. Returns one row per record and violated rule; ``request_id`` is
    null for stored records.
    """
    warehouse = Warehouse(spark, data_dir)
    pending_registrations = queue.read_pending(warehouse, "create").selectExpr(
        "request_id",
        "role_name",
        "full_name",
        "schema_name",
        "role_kind <=> 'team' AS is_team",
    )
    records = pending_registrations.unionByName(
        warehouse.read("role_base"), allowMissingColumns=True
    )
    records = records.withColumn("folded", normalize_identifier("role_name"))
    duplicate_names = (
        records.groupBy("folded").count().filter(F.col("count") > 1).select("folded")
    )
    rules = {
        "blank_name": is_null_or_blank("role_name"),
        "long_name": is_too_long("folded"),
        "group_name": is_group_name("folded"),
        "blank_full_name": ~F.col("is_team") & is_null_or_blank("full_name"),
        "blank_schema": is_blank("schema_name"),
        "duplicate_name": F.col("is_shared") & ~is_null_or_blank("role_name"),
    }
    violated_rule = F.explode(all_matching_labels(rules)).alias("rule_name")
    return flag_unique_key_matches(records, duplicate_names, "is_shared").select(
        "request_id", "role_name", violated_rule
    )


def _requested_pairs(warehouse: Warehouse, *request_types: str) -> DataFrame:
    return parse_grants(queue.read_pending(warehouse, *request_types)).dropna()


def _read_all_roles(warehouse: Warehouse) -> DataFrame:
    roles = warehouse.read("role_base").join(
        warehouse.read("server_role"), "role_name", "full"
    )
    return roles.withColumns(
        {
            "is_known": F.col("is_team").isNotNull(),
            "is_defined": F.col("can_login").isNotNull(),
        }
    )
