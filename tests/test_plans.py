"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from rollbook import catalogue, plain_sql
from tests.compare import assert_matches_sql, get_physical_plan

ENTRY_POINTS = catalogue.discover_entry_points()


@pytest.mark.parametrize(
    "name",
    [
        "access_matrix",
        "drop_owned_impact",
        "drop_roles",
        "role_closure",
        "student_activity",
    ],
)
def test_query_runs_without_broadcast_or_cache(spark, tangle, nothing_broadcast, name):
    result_df = ENTRY_POINTS[name](spark, tangle)
    assert_matches_sql(result_df, tangle, plain_sql.statement(name))
    assert not re.search(
        "Broadcast|Cartesian|Python|InMemoryRelation|RDD", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    ("name", "arguments", "pushed"),
    [
        ("my_activity", {"caller": "ann"}, "EqualTo(user_name,ann)"),
        ("my_activity_summary", {"caller": "ann"}, "_name,ann)"),
        ("user_activity_summary", {"user": "ANN"}, "_name,ann)"),
        ("describe_tables", {"schema": '"Ann"'}, "EqualTo(schema_name,Ann)"),
        ("connection_failures", {}, "EqualTo(error_severity,FATAL)"),
    ],
)
def test_filter_is_pushed_down_to_every_scan(spark, tangle, name, arguments, pushed):
    plan = get_physical_plan(ENTRY_POINTS[name](spark, tangle, **arguments))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed_filters) == plan.count("ReadSchema")
    assert all(pushed in scan_filters for scan_filters in pushed_filters)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("connection_failures", "message"),
        ("stray_sessions_by_client", "query_text"),
        ("open_sessions", "application_name"),
        ("having_excess", "ddl_object"),
    ],
)
def test_scan_prunes_unused_columns(spark, tangle, name, unread):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(ENTRY_POINTS[name](spark, tangle))
    )
    assert schemas and not any(unread in schema for schema in schemas)


def test_per_user_session_limit_is_applied_before_shuffle(spark, tangle):
    plan = get_physical_plan(ENTRY_POINTS["oldest_open_sessions"](spark, tangle))
    assert "row_number(), 3, Partial" in plan


def test_session_events_are_range_partitioned_without_extra_shuffle(spark, tangle):
    plan = get_physical_plan(ENTRY_POINTS["peak_user_connections"](spark, tangle))
    assert re.findall(r"Arguments: (\w+)partitioning", plan) == [
        "hash",
        "range",
        "hash",
        "hash",
    ]
