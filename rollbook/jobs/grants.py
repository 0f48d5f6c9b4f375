"""Role grants and group revocations. Requests are validated against the stored grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import flag_unique_key_matches, anti_join
from rollbook.plans.membership import get_transitive_roles
from rollbook.plans.requests import (
    grant_status,
    parse_grants,
    parse_revocations,
    revocation_status,
)
from rollbook.plans.standing import GRANT_KEY, with_role_flag, with_membership
from rollbook.sources import queue
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def grant_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grant the requested roles, skipping existing memberships and grants that create a cycle."""
    store = Warehouse.for_job(spark, data_dir, output_dir)
    requests = parse_grants(queue.read_pending(store, "grant"))
    server_role = store.read("server_role")
    memberships = get_transitive_roles(
        store.read("role_edge"), requests.select(F.explode(F.array(*GRANT_KEY)))
    )
    reversed_edges = memberships.selectExpr(
        "granted_name AS member_name", "member_name AS granted_name"
    )
    enriched = flag_unique_key_matches(
        with_membership(requests, memberships), reversed_edges, "closes_cycle"
    )
    enriched = with_role_flag(enriched, "member_name", server_role, "is_defined")
    enriched = with_role_flag(enriched, "granted_name", server_role, "role_is_defined")
    outcomes = materialize(
        enriched.select(*requests.columns, grant_status().alias("status"))
    )
    store.append("role_edge", outcomes.filter(F.col("status") == "granted"))
    queue.record(store, outcomes)
    store.commit()
    return outcomes


def revoke_group_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revoke student, instructor, DB manager or team group membership. Roles stay registered.

    Only direct grants can be revoked; inherited memberships are reported as ``unchanged``.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    requests = parse_revocations(queue.read_pending(store, "revoke"))
    role_edge = store.read("role_edge")
    enriched = with_membership(
        requests, get_transitive_roles(role_edge, requests.select("member_name"))
    )
    enriched = with_role_flag(
        enriched, "member_name", store.read("server_role"), "is_defined"
    )
    enriched = with_role_flag(
        enriched, "member_name", store.read("role_base"), "is_known"
    )
    outcomes = materialize(
        enriched.select(*requests.columns, revocation_status().alias("status"))
    )
    revoked = outcomes.filter(F.col("status") == "revoked").select(*GRANT_KEY)
    store.replace("role_edge", anti_join(role_edge, revoked))
    queue.record(store, outcomes)
    store.commit()
    return outcomes.selectExpr("request_id", "member_name AS role_name", "status")
