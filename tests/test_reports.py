"""Tests for report arguments, row ordering, and access through SQL and the CLI."""

from datetime import datetime, timedelta

import pytest

from rollbook import catalogue, cli, sql_api
from rollbook.reports import access, activity, catalog, directory, engagement, sessions
from rollbook.reports.fleet import audit_versions
from tests.compare import assert_same_rows
from tests.tables import (
    NOON,
    account,
    make_log_line,
    minutes_after_noon,
    make_catalog_object,
    user,
    write_tables,
)

NAMES = ("stu_1", "stux1", "Stu_1")


@pytest.fixture(scope="module")
def course(tmp_path_factory):
    """Write three students whose names collide under wildcard matching or naive case folding."""
    return write_tables(
        tmp_path_factory.mktemp("course"),
        role_base=map(user, NAMES),
        server_role=map(account, NAMES),
        role_edge=[(name, "grp_student") for name in NAMES],
        connection_activity=[(name, NOON, "C", name, None) for name in NAMES],
        ddl_activity=[
            (name, minutes_after_noon(1), "CREATE SCHEMA", name, name) for name in NAMES
        ],
        server_log=[
            make_log_line(name, 1, NOON, "connection authorized", name)
            for name in NAMES
        ],
        catalog_column=[
            (name, table, "id", 1, "int", None) for name in NAMES for table in "tT"
        ],
        catalog_object=[
            *(
                make_catalog_object(object_id, name, "t", "r", name)
                for object_id, name in enumerate(NAMES)
            ),
            make_catalog_object(8, "public", "old", "r", "grp_instructor"),
            make_catalog_object(9, "public", "older", "S", "grp_dbmanager"),
        ],
    )


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


@pytest.mark.parametrize(
    ("report", "argument", "column"),
    [
        (activity.user_activity, "user", "user_name"),
        (activity.user_ddl_activity, "user", "user_name"),
        (activity.user_connection_activity, "user", "user_name"),
        (activity.user_activity_summary, "user", "user_name"),
        (activity.student_activity_summary_anon, "user", "last_ddl_object"),
        (activity.student_activity_anon, "user", "session_id"),
        (sessions.list_user_connections, "user", "user_name"),
        (catalog.owned_objects, "role", "owner_name"),
        (catalog.list_tables, "schema", "user_name"),
        (catalog.describe_tables, "schema", "schema_name"),
    ],
)
def test_name_argument_is_normalized_and_matched_literally(
    spark, course, report, argument, column
):
    for raw_name, expected in {"STU_1": "stu_1", '"Stu_1"': "Stu_1"}.items():
        assert set(values(report(spark, course, **{argument: raw_name}), column)) == {
            expected
        }


def test_pattern_option_enables_wildcard_matching(spark, course):
    activity_df = activity.student_activity(
        spark, course, user="STU_%", pattern=True, sort=True
    )
    assert values(activity_df, "user_name") == ["stu_1", "stu_1", "stux1", "stux1"]
    assert values(activity_df, "activity_type") == ["DDL Query", "Connection"] * 2


@pytest.mark.parametrize(
    "report", [directory.users, directory.team_members, catalog.student_table_count]
)
def test_sort_option_orders_report(spark, tangle, scattered, report):
    names = [row[0] for row in report(spark, tangle, sort=True).collect()]
    assert len(names) > 2 and names == sorted(names)


def test_caller_sees_only_own_rows(spark, course):
    for report in (
        activity.my_activity,
        activity.my_ddl_activity,
        activity.my_connection_activity,
    ):
        assert set(values(report(spark, course, caller="Stu_1"), "session_id")) == {
            "Stu_1"
        }
    summary_df = activity.my_activity_summary(
        spark, course, caller="Stu_1", time_zone="Asia/Kolkata"
    )
    assert values(summary_df, "last_connection_at") == [
        NOON + timedelta(hours=5, minutes=30)
    ]
    assert activity.my_activity_summary(spark, course, caller="%").count() == 0


def test_activity_is_sorted_newest_first_across_dst_fall_back(
    spark, warehouse, scattered
):
    times = {
        "early": datetime(2024, 11, 3, 5, 45),
        "late": datetime(2024, 11, 3, 6, 15),
    }
    rows = [
        (name, time, "C", label, None) for name in "ba" for label, time in times.items()
    ]
    actual = activity.user_activity(
        spark, warehouse(connection_activity=rows)
    ).collect()
    assert [(r.user_name, r.session_id) for r in actual] == [
        (name, label) for name in "ab" for label in ("late", "early")
    ]
    assert actual[0].activity_at < actual[1].activity_at


def test_summaries_and_table_lists_are_sorted_by_name(spark, tangle, scattered):
    names = [
        row.user_name for row in activity.user_activity_summary(spark, tangle).collect()
    ]
    tables = [row[:3] for row in catalog.student_tables(spark, tangle).collect()]
    assert names == sorted(names) and tables == sorted(tables)


def test_strict_anonymization_removes_user_names(spark, course):
    rows = activity.student_activity_anon(spark, course, strict=True).collect()
    assert len(rows) == 6 and not any(name in row for row in rows for name in NAMES)


def test_catalog_arguments(spark, course):
    assert values(
        catalog.orphan_objects(spark, course, group="Instructors"), "object_id"
    ) == [8]
    assert values(catalog.orphan_objects(spark, course, group="d"), "object_id") == [9]
    with pytest.raises(ValueError):
        catalog.orphan_objects(spark, course, group="students")
    tables = catalog.list_tables(spark, course, schema="PUBLIC").collect()
    assert_same_rows(tables, [(None, "public", "old", "BASE TABLE")])
    description_df = catalog.describe_tables(spark, course, schema="stu_1", table='"T"')
    assert values(description_df, "table_name") == ["T"]
    column_checks_df = catalog.is_column_defined(
        spark, course, wanted=[("T", "ID"), ("t", '"ID"')]
    )
    assert_same_rows(
        column_checks_df.drop("user_name").collect(),
        [("t", "id", True), ("t", "ID", False)] * 3,
    )


def test_no_violations_when_schema_drops_are_allowed(spark, tangle):
    assert access.schema_drop_violations(spark, tangle).count() > 0
    assert (
        access.schema_drop_violations(spark, tangle, allow_schema_drop=True).count()
        == 0
    )


def test_gap_equal_to_threshold_does_not_start_new_visit(spark, warehouse):
    times = [
        minutes_after_noon(0),
        minutes_after_noon(10),
        minutes_after_noon(20) + timedelta(microseconds=1),
    ]
    folder = warehouse(
        role_base=[user("ann")],
        role_edge=[("ann", "grp_student")],
        connection_activity=[("ann", time, "C", "a.1", None) for time in times],
    )
    visits_df = engagement.student_visits(spark, folder, gap_minutes=10)
    assert_same_rows(
        visits_df.select("visit_no", "connection_count").collect(), [(1, 2), (2, 1)]
    )


def test_version_audit(spark):
    servers_df = spark.createDataFrame(
        [(90603,), (130004,), (None,)], "version_num int"
    )
    audit_df = audit_versions(servers_df, required="13.4", recommended="16")
    assert audit_df.columns[2:5] == ["diff_to_13_4", "diff_to_16", "major_diff_to_16"]
    expected = [
        (90603, "9.6.3", -4, -7, -7, "before"),
        (130004, "13.4", 0, -3, -3, "equal"),
        [None] * 6,
    ]
    assert_same_rows(audit_df.collect(), expected)


def test_reports_can_be_queried_in_sql(spark, course):
    sql_api.register_functions(spark)
    sql_api.register_views(spark, course, "students")
    result_df = spark.sql("SELECT * FROM students WHERE user_name = fold('STUX1')")
    assert values(result_df, "ddl_count") == [1]


def test_cli_runs_report(spark, course, output, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(
        [
            "open_sessions",
            course,
            "--at-utc",
            minutes_after_noon(2).isoformat(),
            "--save-to",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "open_seconds") == [120] * 3


def test_cli_exposes_every_entry_point():
    parser = cli.build_parser()
    required_args = {
        "is_column_defined": ["--wanted", "t.id"],
        "term_rollover": ["--new-owner", "ann"],
    }
    for name, function in catalogue.discover_entry_points().items():
        options = (
            ["--caller", "ann"]
            if name.startswith("my_")
            else required_args.get(name, [])
        )
        assert parser.parse_args([name, "folder", *options]).run is function
    assert "nightly_activity_refresh" in parser.format_help()
    with pytest.raises(SystemExit):
        parser.parse_args(["my_activity", "folder"])
