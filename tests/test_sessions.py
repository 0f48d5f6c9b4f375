"""Tests for session reports with timestamp ties, nulls and duplicates. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from rollbook.plans.sessions import deduplicate_log_lines
from rollbook.reports.sessions import peak_user_connections, server_concurrency
from rollbook.settings import UNKNOWN_SESSION_ID
from rollbook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.tables import NOON, make_log_line, minutes_after_noon

pytestmark = pytest.mark.usefixtures("scattered")


def session(user_name, session_id, start, end=None):
    events = {"C": start, "D": end}.items()
    return [
        (user_name, minutes_after_noon(minutes), event_type, session_id)
        for event_type, minutes in events
        if minutes is not None
    ]


def test_back_to_back_sessions_do_not_overlap(spark, warehouse):
    intervals = [(0, 60)] * 200 + [(60, 120)] * 150 + [(120, 130)] * 200
    rows = [
        row
        for n, interval in enumerate(intervals)
        for row in session("lab", f"a.{n}", *interval)
    ]
    warehouse_dir = warehouse(connection_activity=rows)
    assert_same_rows(
        peak_user_connections(spark, warehouse_dir).collect(),
        [("lab", 550, 200, minutes_after_noon(0))],
    )
    assert_same_rows(
        server_concurrency(spark, warehouse_dir).collect(),
        [
            (minutes_after_noon(0), 200, 200),
            (minutes_after_noon(60), 150, 150),
            (minutes_after_noon(120), 200, 200),
        ],
    )


def test_peak_connections_ignore_duplicates_and_invalid_sessions(spark, warehouse):
    rows = [
        *session("ann", "a.1", 0, 10) * 2,
        *session("ann", "a.1", 1, 30),
        *session("ann", "a.2", 5),
        *session("ann", "a.3", 20, 40),
        *session("ann", "a.4", 6, 6),
        *session("ann", "a.5", 7, 2),
        *session("ann", None, 6),
        *session("ann", UNKNOWN_SESSION_ID, 6),
        *session(None, "a.1", 3, 4),
        *session("bob", "b.1", None, 8),
        ("bob", None, "C", "b.2"),
        ("bob", minutes_after_noon(1), None, "b.3"),
    ]
    assert_same_rows(
        peak_user_connections(spark, warehouse(connection_activity=rows)).collect(),
        [("ann", 3, 2, minutes_after_noon(5)), (None, 1, 1, minutes_after_noon(3))],
    )


def test_deduplication_splits_only_long_sessions_across_partitions(spark, warehouse):
    line_counts = {"short": 50, "long": 20_000}
    lines = [
        make_log_line(session_id, n, NOON, "x")
        for session_id in line_counts
        for n in range(line_counts[session_id])
    ]
    log_df = Warehouse(spark, warehouse(server_log=lines * 2)).read("server_log")
    deduplicated_df = deduplicate_log_lines(
        log_df, "user_name", summed_by=["user_name"]
    )
    partition_counts_df = (
        deduplicated_df.withColumn("task", F.spark_partition_id())
        .groupBy("session_id", "task")
        .count()
    )
    partition_sizes = dict(
        partition_counts_df.groupBy("session_id").agg(F.collect_list("count")).collect()
    )
    assert partition_sizes["short"] == [50]
    assert sum(partition_sizes["long"]) == 20_000 > 2 * max(partition_sizes["long"])
