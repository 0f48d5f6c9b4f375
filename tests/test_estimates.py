"""Test sketch estimates against exact results, and models against observed outcomes."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import numpy as np
import pytest

from rollbook import plain_sql, sample_term
from rollbook.reports import estimates, profiles
from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import NOON, make_log_line, read_rows, sample_dir, user

LARGE_SAMPLE_DIR = sample_dir("sf0.1")


def run_reference_query(data_dir, sql, **subqueries):
    with connect_duckdb(data_dir) as connection:
        statements = {
            name: f"({plain_sql.statement(query_name)})"
            for name, query_name in subqueries.items()
        }
        return connection.sql(sql.format(**statements)).fetchall()


@pytest.mark.parametrize("data", ["large", "tangle"])
def test_approx_active_users_are_within_five_percent(spark, tangle, data):
    data_dir = LARGE_SAMPLE_DIR if data == "large" else tangle
    sql = """SELECT timezone('America/New_York', timezone('UTC', at_utc))::DATE, user_name
        FROM {events}"""
    users_by_day = defaultdict(set)
    for day, name in run_reference_query(data_dir, sql, events="activity_events"):
        users_by_day[day].add(name)
    rows = estimates.approx_active_users(spark, data_dir).collect()
    assert sorted(row.activity_date for row in rows) == sorted(users_by_day)
    for day, daily_estimate, weekly_estimate in rows:
        weekly_users = set().union(
            *(users_by_day.get(day - timedelta(days=n), ()) for n in range(7))
        )
        assert daily_estimate == pytest.approx(len(users_by_day[day]), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05)


@pytest.mark.parametrize("data", ["large", "tangle"])
def test_session_length_quantile_rank_error_is_within_half_a_percent(
    spark, tangle, data
):
    data_dir = LARGE_SAMPLE_DIR if data == "large" else tangle
    sql = """SELECT coalesce(application_name, ''), list(duration_ms ORDER BY duration_ms)
        FROM {sessions} WHERE duration_ms IS NOT NULL GROUP BY 1"""
    durations_by_app = dict(
        run_reference_query(data_dir, sql, sessions="session_history")
    )
    rows = estimates.approx_session_lengths(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        name: len(durations) for name, durations in durations_by_app.items()
    }
    for name, count, *quantiles in rows:
        for probability, duration in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = ceil((probability + 0.005) * count)
            assert duration in durations_by_app[name][min_rank - 1 : max_rank]


def test_frequent_errors_finds_heavy_hitters_in_long_tailed_data(spark, warehouse):
    texts = (
        ["early"] * 21
        + [f"rare {n}" for n in range(2939)]
        + ["hot"] * 1000
        + ["", "Hot"] * 20
    )
    texts = [*texts[1:], "early", None, None]
    lines = [
        make_log_line("a.1", n, NOON, "", error_severity="ERROR", query_text=t)
        for n, t in enumerate(texts)
    ]
    lines += [
        make_log_line("b.1", n, NOON, "", query_text="no error") for n in range(99)
    ]
    result_df = estimates.approx_frequent_errors(spark, warehouse(server_log=lines))
    assert_same_rows(result_df.collect(), [("hot", 1000), ("early", 21)])


def test_frequent_errors_match_exact_counts_on_large_sample(spark):
    failures = run_reference_query(
        LARGE_SAMPLE_DIR,
        "SELECT query_text FROM server_log WHERE error_severity = 'ERROR'",
    )
    counts = Counter(text for (text,) in failures if text is not None)
    expected = [pair for pair in counts.items() if pair[1] > 0.005 * counts.total()]
    assert_same_rows(
        estimates.approx_frequent_errors(spark, LARGE_SAMPLE_DIR).collect(), expected
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_student_clusters_are_compact_and_ordered_by_activity(spark, size):
    data_dir = sample_dir(size)
    rows = profiles.cluster_student_activity(spark, data_dir).collect()
    sql = """SELECT role_name, count(*) FILTER (NOT is_ddl), count(*) FILTER (is_ddl),
        count(DISTINCT at_utc::DATE) FROM {students} LEFT JOIN {events} ON user_name = role_name
        GROUP BY 1"""
    assert_same_rows(
        [row[:4] for row in rows],
        run_reference_query(
            data_dir, sql, students="student_names", events="activity_events"
        ),
    )
    features = np.log1p([row[1:4] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * total_sum_of_squares
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_ranks_inactive_students_higher(spark, size):
    data_dir = sample_dir(size)
    rows = sample_term.predict_inactive_students(spark, data_dir).collect()
    sql = """SELECT user_name, NOT bool_or(at_utc >= '2024-10-21' AND at_utc < '2024-11-04')
        FROM {events} WHERE NOT is_ddl AND user_name IN {students}
        GROUP BY 1 HAVING min(at_utc) < '2024-10-21'"""
    outcomes = run_reference_query(
        data_dir, sql, students="student_names", events="activity_events"
    )
    assert_same_rows([(row.user_name, row.was_inactive) for row in rows], outcomes)
    inactive_risks, active_risks = (
        np.array([r.risk for r in rows if r.was_inactive == label])
        for label in (True, False)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert (np.sign(inactive_risks[:, None] - active_risks).mean() + 1) / 2 >= 0.65


def test_forecast_does_not_leak_post_cutoff_data(spark, sample, warehouse):
    time_columns = {
        "connection_activity": "activity_at_utc",
        "ddl_activity": "statement_started_at_utc",
    }
    tables = {
        table: read_rows(sample, table)
        for table in ("role_base", "role_edge", *time_columns)
    }
    for table, time_column in time_columns.items():
        tables[table] = [
            row for row in tables[table] if row[time_column] < sample_term.MIDTERM_UTC
        ]
    pre_cutoff_risks, full_data_risks = (
        {
            row.user_name: row.risk
            for row in sample_term.predict_inactive_students(spark, data_dir).collect()
        }
        for data_dir in (warehouse(**tables), sample)
    )
    assert pre_cutoff_risks == pytest.approx(full_data_risks, abs=1e-9)


def test_models_handle_insufficient_training_data(spark, warehouse):
    just_before_cutoff = sample_term.MIDTERM_UTC - timedelta(microseconds=1)
    data_dir = warehouse(
        role_base=map(user, "abc"),
        role_edge=[(name, "grp_student") for name in "abc"],
        connection_activity=[("a", just_before_cutoff, "C", "a.1", None)],
    )
    assert_same_rows(
        sample_term.predict_inactive_students(spark, data_dir).collect(),
        [("a", 0.5, True)],
    )
    clusters_df = profiles.cluster_student_activity(spark, data_dir).select(
        "user_name", "cluster_id"
    )
    assert_same_rows(clusters_df.collect(), [("a", 1), ("b", 0), ("c", 0)])
