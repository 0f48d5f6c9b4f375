"""Tables that grow with the warehouse must not be broadcast, however well they compress."""

import pytest

from rollbook import plain_sql
from rollbook.operators.joins import BROADCAST_LIMIT_SETTING
from rollbook.plans.membership import get_group_members
from tests.compare import assert_matches_sql, get_physical_plan
from tests.tables import (
    QUERIES,
    account,
    make_requests,
    team,
    make_catalog_object,
    user,
)


@pytest.fixture
def assert_no_broadcast(spark, warehouse, with_settings, written_plans):
    """Return a function asserting that a query matches its SQL and has no broadcast hash join.

    The input files look small to Spark, but the library's row-based check treats them as large.
    """
    with_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "8k", BROADCAST_LIMIT_SETTING: "-1"}
    )
    data_dir = warehouse(
        role_base=[user("ann"), team("red")],
        server_role=map(account, ["ann", "red", "headtutor"]),
        role_edge=[("ann", "grp_student"), ("ann", "red")],
        catalog_object=[
            make_catalog_object(1, "ann", "ann", "n", "ann"),
            make_catalog_object(2, "red", "work", "r", "ann"),
        ],
        admin_request=make_requests(
            ("create", "bob", {"role_kind": "student", "full_name": "Bob"})
        ),
    )

    def check_query(query_name):
        result_df = QUERIES[query_name](spark, data_dir)
        # Single-name lookups, such as the new owner, use a one-row nested loop join and are allowed.
        plan_lines = "\n".join(
            [*written_plans, get_physical_plan(result_df)]
        ).splitlines()
        assert not [line for line in plan_lines if "BroadcastHashJoin" in line]
        assert_matches_sql(result_df, data_dir, plain_sql.statement(query_name))

    return check_query


def test_large_graph_traversal_broadcasts_only_small_frontiers(
    spark, with_settings, written_plans
):
    with_settings({BROADCAST_LIMIT_SETTING: "4000"})
    grants = [
        ("lab", "grp_student"),
        *((f"u{n}", "lab") for n in range(200)),
        ("lab", "u0"),
    ]
    role_edge_df = spark.createDataFrame(
        grants, "member_name string, granted_name string"
    )
    assert get_group_members(role_edge_df).count() == 201
    assert sum(plan.count("BroadcastExchange") for plan in written_plans) == 1


def test_register_roles_does_not_broadcast_tables(assert_no_broadcast):
    assert_no_broadcast("register_roles")


def test_register_group_members_does_not_broadcast_tables(assert_no_broadcast):
    assert_no_broadcast("register_group_members")


def test_term_rollover_does_not_broadcast_tables(assert_no_broadcast):
    assert_no_broadcast("term_rollover")


def test_role_lookup_does_not_broadcast_tables(assert_no_broadcast):
    assert_no_broadcast("role_lookup")


def test_registry_drift_does_not_broadcast_tables(assert_no_broadcast):
    assert_no_broadcast("registry_drift")


def test_drop_all_students_does_not_broadcast_tables(assert_no_broadcast):
    assert_no_broadcast("drop_all_students")
