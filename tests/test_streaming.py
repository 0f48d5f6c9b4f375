"""Streams over shuffled files, with a stop at the worst moment, end like the batch statement."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import plain_sql
from rollbook.jobs.nightly import nightly_activity_refresh
from rollbook.jobs.upkeep import compact_activity, obsolete_files
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import runner
from rollbook.streaming.activity import (
    stream_activity_totals,
    stream_connection_log,
    stream_ddl_events,
)
from rollbook.streaming.monitoring import stream_login_alerts, stream_open_sessions
from rollbook.streaming.runner import Pace
from rollbook.streaming.teams import stream_team_membership
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    NOON,
    append_rows,
    make_csv_record,
    make_log_line,
    minutes_after_noon,
    read_committed_rows,
    user,
)
from tests.tangle import generate_random_tables

STREAM_INPUT_TABLES = {
    stream_connection_log: ["server_log"],
    stream_ddl_events: ["ddl_trigger_event"],
    stream_activity_totals: ["connection_activity", "ddl_activity"],
    stream_open_sessions: ["connection_activity"],
    stream_login_alerts: ["server_log"],
    stream_team_membership: ["admin_request"],
}


@pytest.mark.parametrize("stream", STREAM_INPUT_TABLES)
def test_arrival_order_and_stops_do_not_matter(
    spark, tangle, warehouse, output, monkeypatch, stream
):
    tables = generate_random_tables(seed=1)
    feeds = {table: tables.pop(table) for table in STREAM_INPUT_TABLES[stream]}
    folder = warehouse(**tables)
    commit = Warehouse.commit
    for rows in feeds.values():
        random.Random(0).shuffle(rows)

    def deliver(*quarters):
        for table, rows in feeds.items():
            for quarter in quarters:
                append_rows(folder, table, rows[quarter::4])

    def commit_then_stop(store, **progress):
        commit(store, **progress)
        if any(mark["batch"] >= 0 for mark in progress.values()):
            raise InterruptedError("stopped before the stream's own checkpoint")

    deliver(0, 1)
    with (
        monkeypatch.context() as patch,
        pytest.raises(StreamingQueryException, match="stopped before"),
    ):
        patch.setattr(Warehouse, "commit", commit_then_stop)
        stream(spark, folder, output)
    deliver(2, 3)
    result = stream(spark, folder, output, pace=Pace(max_files=1))
    assert_matches_sql(result, tangle, plain_sql.statement(stream.__name__))


def test_a_batch_rewrites_only_the_files_in_which_a_row_changes(
    spark, warehouse, output
):
    folder = warehouse(role_base=[user("ann")])

    def arrive(session_id, number, time, user_name="ann"):
        append_rows(
            folder,
            "server_log",
            [
                make_log_line(
                    session_id, number, time, "connection authorized", user_name
                )
            ],
        )
        return set(stream_connection_log(spark, folder, output).inputFiles())

    first = arrive("a.1", 1, minutes_after_noon(0))
    second = arrive("b.1", 2, minutes_after_noon(9))
    third = arrive("b.1", 1, minutes_after_noon(5))
    assert first < second and second & third == first
    for _ in range(2):
        assert third <= arrive("c.1", 1, minutes_after_noon(7), "eve")
    rows = read_committed_rows(
        spark, output, "connection_activity", "session_id", "activity_at_utc"
    )
    assert_same_rows(
        rows, [("a.1", minutes_after_noon(0)), ("b.1", minutes_after_noon(5))]
    )
    rejects = read_committed_rows(
        spark, output, "rejected_connection", "user_name", "status"
    )
    assert rejects == [("eve", "unknown_user")]


def test_streams_follow_what_jobs_commit_and_count_nothing_twice(
    spark, warehouse, tmp_path
):
    def logged(day, session_id, **cells):
        record = make_csv_record(
            log_time=f"2024-11-{day} 09:00:00 EST", session_id=session_id, **cells
        )
        return day, f"postgresql-11.{day}.csv", record

    def counts():
        [totals] = stream_activity_totals(
            spark, live, str(tmp_path / "totals")
        ).collect()
        [sessions] = stream_open_sessions(
            spark, live, str(tmp_path / "sessions")
        ).collect()
        return totals.connection_count, sessions.open_count, sessions.closed_count

    folder = warehouse(
        role_base=[user("ann")],
        connection_activity=[("ann", NOON, "C", "a.1", "")],
        log_record=[logged(21, "b.1"), logged(22, "a.1", message="disconnection")],
    )
    live = str(tmp_path / "live, current")
    append_rows(
        f"{live}/connection_activity",
        "connection_activity",
        [("stray", NOON, "C", "x", "")],
    )
    nightly_activity_refresh(spark, folder, live, today=date(2024, 11, 21))
    assert counts() == (2, 2, 0)
    nightly_activity_refresh(spark, folder, live, today=date(2024, 11, 22))
    assert counts() == (2, 1, 1)
    compact_activity(spark, live, live)
    assert counts() == (2, 1, 1)


def test_a_batch_for_one_user_leaves_the_other_files_alone(spark, warehouse, output):
    folder = warehouse()

    def arrive(user_name):
        append_rows(folder, "connection_activity", [(user_name, NOON, "C", "a.1", "")])
        totals = stream_activity_totals(spark, folder, output)
        return {
            row.user_name: row
            for row in totals.select("*", "_metadata.file_name").collect()
        }

    first = arrive("ann")
    second = arrive("bob")
    third = arrive("bob")
    assert (
        first["ann"] == second["ann"] == third["ann"]
        and third["bob"].connection_count == 2
    )
    obsolete = obsolete_files(spark, output, keep_versions=1).collect()
    assert [Path(row.path).name for row in obsolete] == [second["bob"].file_name]
    assert obsolete_files(spark, output, keep_versions=2).collect() == []


def test_a_running_stream_takes_csv_files_as_they_come(
    spark, warehouse, output, monkeypatch
):
    folder = warehouse(role_base=[user("ann")])
    pauses = []
    (log_dir := Path(folder) / "logs").mkdir()
    (log_dir / "1.csv").write_text(make_csv_record(hint='"two\nlines"') + "\ntorn\n")

    def pause(seconds):
        if pauses:
            raise InterruptedError
        pauses.append(seconds)
        (log_dir / "2.csv").write_text(make_csv_record(session_id="b.1"))

    monkeypatch.setattr(runner, "sleep", pause)
    with pytest.raises(InterruptedError):
        stream_connection_log(
            spark, folder, output, log_dir=str(log_dir), pace=Pace("2 minutes")
        )
    assert_same_rows(
        read_committed_rows(spark, output, "connection_activity", "session_id"),
        [["a.1"], ["b.1"]],
    )
    assert read_committed_rows(
        spark, output, "quarantined_log_record", "record_text"
    ) == [("torn",)]
    assert pauses == [120]
