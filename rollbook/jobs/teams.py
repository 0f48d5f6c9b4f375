"""Jobs that add and remove team members. Requests are validated against the stored tables.

Objects that a departing student owns in the team's schema are reassigned to the team. The other
members can keep using them, and later changes to the student's account do not affect them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import coalesce_zero
from rollbook.operators.joins import (
    flag_matches,
    skew_join,
    semi_join,
    with_shuffle_hint,
    anti_join,
)
from rollbook.plans.membership import get_team_and_group_members
from rollbook.plans.ownership import (
    OWNERSHIP_KEY,
    find_blocked_ownership_keys,
    resolve_object_transfers,
    count_owned_objects,
    with_new_owners,
)
from rollbook.plans.requests import (
    remove_all_status,
    team_join_status,
    team_leave_status,
    parse_remove_all_requests,
    parse_grants,
)
from rollbook.plans.standing import (
    GRANT_KEY,
    student_members,
    team_schemas,
    with_team_membership,
)
from rollbook.sources import queue
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

_NAME_ALIASES = ("member_name AS student_name", "granted_name AS team_name")


def add_to_team(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add students to teams as requested. Adding an existing member is harmless."""
    store = Warehouse.for_job(spark, data_dir, output_dir)
    requests = parse_grants(queue.read_pending(store, "add_to_team"))
    enriched = with_team_membership(
        requests, store.read("role_base"), store.read("role_edge")
    )
    outcomes = materialize(enriched.withColumn("status", team_join_status()))
    store.append("role_edge", outcomes.filter(F.col("status") == "added"))
    queue.record(store, outcomes)
    store.commit()
    return outcomes.selectExpr("request_id", *_NAME_ALIASES, "status")


def remove_from_team(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove students from teams as requested, and count the objects reassigned for each.

    An ``inherited`` membership cannot be revoked, but the objects are still reassigned.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    outcomes = leave_teams(
        store, parse_grants(queue.read_pending(store, "remove_from_team"))
    )
    queue.record(store, outcomes)
    store.commit()
    return outcomes.selectExpr("request_id", *_NAME_ALIASES, "status", "objects_moved")


def leave_teams(store: Warehouse, requests: DataFrame) -> DataFrame:
    """Stage team removals and return the requests with ``status`` and ``objects_moved`` added.

    ``requests`` must have ``request_id``, ``member_name`` and ``granted_name`` columns.
    """
    catalog = store.read("catalog_object")
    enriched = with_team_membership(
        requests, store.read("role_base"), store.read("role_edge")
    )
    blocked_keys = with_shuffle_hint(find_blocked_ownership_keys(catalog))
    enriched = flag_matches(
        _with_ownership_key(enriched), blocked_keys, "has_foreign_table"
    )
    outcomes = materialize(enriched.withColumn("status", team_leave_status()))
    is_departing = F.col("status").isin("removed", "inherited")
    _revoke_memberships(store, outcomes.filter(is_departing))
    return _with_moved_object_count(outcomes, is_departing, catalog)


def remove_all_from_team(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove all students from the requested teams, and return the outcome for each student.

    Other members are unaffected. Removal is all-or-nothing per team: a team is ``blocked`` if one
    of its students owns a foreign table in its schema, since foreign tables cannot be reassigned.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    role_base = store.read("role_base")
    catalog = store.read("catalog_object")
    teams = team_schemas(role_base)
    requests = parse_remove_all_requests(
        queue.read_pending(store, "remove_all_from_team")
    )
    requests = requests.join(teams, "granted_name", "left")
    members = _get_team_students(requests.dropna(), role_base, store.read("role_edge"))
    members = materialize(
        flag_matches(members, find_blocked_ownership_keys(catalog), "has_foreign_table")
    )
    blocked_teams = members.filter("has_foreign_table").select("granted_name")
    members = flag_matches(members, blocked_teams, "blocked")
    is_departing = ~F.col("blocked")

    _revoke_memberships(store, members.filter(is_departing))
    requests = flag_matches(requests, blocked_teams, "blocked")
    queue.record(store, requests.withColumn("status", remove_all_status()))
    store.commit()
    return _with_moved_object_count(members, is_departing, catalog).selectExpr(
        *reversed(_NAME_ALIASES),
        "blocked",
        "is_direct AND NOT blocked AS grant_removed",
        "objects_moved"
    )


def _get_team_students(
    requests: DataFrame, role_base: DataFrame, role_edge: DataFrame
) -> DataFrame:
    """Return one row per requested team and student, with the team's earliest ``request_id``."""
    first_request = F.min("request_id").alias("request_id")
    teams = requests.groupBy("granted_name", "team_schema").agg(first_request)
    team_roles = semi_join(role_base, teams.selectExpr("granted_name AS role_name"))
    memberships = get_team_and_group_members(
        team_roles, role_edge, settings.STUDENT_GROUP
    )
    students = student_members(role_base, memberships)
    members = memberships.join(students, "member_name").join(teams, "granted_name")
    return _with_ownership_key(flag_matches(members, role_edge, "is_direct"))


def _with_ownership_key(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*", "team_schema AS schema_name", "member_name AS owner_name"
    )


def _revoke_memberships(store: Warehouse, removals: DataFrame) -> None:
    catalog = store.read("catalog_object")
    transfers = resolve_object_transfers(
        catalog, removals.withColumn("new_owner", F.col("granted_name"))
    )
    store.replace("catalog_object", with_new_owners(catalog, transfers))
    revoked = with_shuffle_hint(removals.select(*GRANT_KEY))
    store.replace("role_edge", anti_join(store.read("role_edge"), revoked))


def _with_moved_object_count(
    members: DataFrame, is_departing: Column, catalog: DataFrame
) -> DataFrame:
    with_counts = skew_join(
        members,
        count_owned_objects(catalog, members.filter(is_departing)),
        OWNERSHIP_KEY,
    )
    return with_counts.withColumn(
        "objects_moved", coalesce_zero(F.when(is_departing, F.col("object_count")))
    )
