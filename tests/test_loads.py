"""Tests for the warehouse tables written by the activity load jobs. All log lines are synthetic."""

from datetime import date

import pytest

from rollbook import plain_sql
from rollbook.jobs import ddl_ingest, nightly
from rollbook.jobs.catch_up import import_daily_catch_up
from rollbook.jobs.ddl_ingest import ingest_ddl_events
from rollbook.jobs.upgrade import upgrade_activity_tables
from rollbook.jobs.upkeep import truncate_activity
from rollbook.sample_term import LAST_DAY
from rollbook.settings import UNKNOWN_SESSION_ID
from tests.compare import assert_matches_sql, assert_same_rows, to_multiset
from tests.tables import NOON, append_rows, make_csv_record, read_committed_rows, user

LOADED_TABLES = (
    "connection_activity",
    "ddl_activity",
    "rejected_connection",
    "quarantined_log_record",
)


def write_log_folder(folder, records_by_file):
    folder.mkdir()
    for name, records in records_by_file.items():
        (folder / name).write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )
    return str(folder)


def test_incremental_ingest_reads_only_new_files_and_deduplicates_events(
    spark, warehouse, output, monkeypatch
):
    def make_ddl_event(statement_id):
        return (
            statement_id,
            "ddl_command_end",
            NOON,
            "ann",
            NOON,
            7,
            "CREATE TABLE",
            "ann.t",
        )

    def record_input_files(events_df, role_base_df):
        files_read.append([path.rpartition("/")[2] for path in events_df.inputFiles()])
        return original_fn(events_df, role_base_df)

    files_read = []
    original_fn = ddl_ingest.logged_firings
    monkeypatch.setattr(ddl_ingest, "logged_firings", record_input_files)
    folder = warehouse(role_base=[user("ann")], ddl_trigger_event=[make_ddl_event(2)])
    assert [
        row.statement_id for row in ingest_ddl_events(spark, folder, output).collect()
    ] == [2]
    append_rows(folder, "ddl_trigger_event", map(make_ddl_event, (1, 1, 2)))
    assert [
        row.statement_id for row in ingest_ddl_events(spark, folder, output).collect()
    ] == [1]
    assert ingest_ddl_events(spark, folder, output).collect() == []
    assert files_read == [["part-0.parquet"], ["part-1.parquet"], []]


@pytest.mark.parametrize(
    "job",
    [
        ingest_ddl_events,
    ],
)
def test_job_is_idempotent(spark, tangle, output, job):
    def snapshot_tables(folder):
        return {
            table: to_multiset(read_committed_rows(spark, folder, table))
            for table in LOADED_TABLES
        }

    job(spark, tangle, output)
    after_first_run = snapshot_tables(output)
    assert after_first_run != snapshot_tables(tangle)
    job(spark, tangle, output)
    assert snapshot_tables(output) == after_first_run


def test_resumed_catch_up_matches_uninterrupted_run(spark, tangle, tmp_path):
    baseline_dir = str(tmp_path / "straight")
    resumed_dir = str(tmp_path / "halting")
    expected = import_daily_catch_up(spark, tangle, baseline_dir).collect()
    assert (
        import_daily_catch_up(
            spark, tangle, resumed_dir, through=date(2024, 11, 2)
        ).count()
        == 2
    )
    assert_same_rows(
        import_daily_catch_up(spark, tangle, resumed_dir, days_per_commit=1).collect(),
        expected,
    )
    for table in ("connection_activity", "lost_connection"):
        assert_same_rows(
            read_committed_rows(spark, resumed_dir, table),
            read_committed_rows(spark, baseline_dir, table),
        )


@pytest.mark.parametrize("step", ["ingest_firings", "_running_totals"])
def test_interrupted_nightly_refresh_publishes_no_totals_and_resumes(
    spark, tangle, output, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, step, interrupt)
        nightly.nightly_activity_refresh(spark, tangle, output, today=LAST_DAY)
    assert read_committed_rows(
        spark, output, "import_summary"
    ) and not read_committed_rows(spark, output, "nightly_totals")
    totals_df = nightly.nightly_activity_refresh(spark, tangle, output, today=LAST_DAY)
    assert_matches_sql(
        totals_df, tangle, plain_sql.statement("nightly_activity_refresh")
    )
    rerun_df = nightly.nightly_activity_refresh(spark, tangle, output, today=LAST_DAY)
    assert rerun_df.filter("new_ddl_count + new_connection_count > 0").count() == 0


def test_nightly_totals_accumulate_until_table_is_rewritten(spark, warehouse, output):
    def make_log_record(day):
        record = make_csv_record(
            log_time=f"2024-11-{day} 09:00:00 EST", session_id=f"{day}.1"
        )
        return day, f"postgresql-11.{day}.csv", record

    def run_nightly(day):
        totals_df = nightly.nightly_activity_refresh(
            spark, folder, output, today=date(2024, 11, day)
        )
        (row,) = totals_df.collect()
        return (
            row.connection_count,
            row.new_connection_count,
            row.last_connection_at_utc.day,
        )

    folder = warehouse(
        role_base=[user("ann")],
        connection_activity=[("ann", NOON, "C", "a.1", "")],
        log_record=map(make_log_record, (21, 22, 24)),
    )
    assert [run_nightly(day) for day in (21, 22, 23)] == [
        (2, 1, 21),
        (3, 1, 22),
        (3, 0, 22),
    ]
    runs = read_committed_rows(spark, output, "import_summary", "run", "log_date")
    assert min(day for run, day in runs if run == max(runs)[0]) == date(2024, 11, 22)
    truncate_activity(spark, folder, output)
    assert run_nightly(24) == (1, 1, 24)


def test_legacy_activity_table_upgrade_is_idempotent(spark, tmp_path):
    legacy_tables = {
        "connection_activity": "NOON AS accepted_at_utc",
        "ddl_activity": """
            NOON AS statement_started_at_utc, 'DROP VIEW' AS ddl_operation, 'a.v' AS ddl_object""",
    }
    for table, columns in legacy_tables.items():
        columns = columns.replace("NOON", f"TIMESTAMP_NTZ '{NOON}'")
        legacy_df = spark.sql(f"SELECT 'ann' AS user_name, {columns} FROM range(2)")
        legacy_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    expected = 2 * [
        ("connection_activity", "ann", NOON, "C", UNKNOWN_SESSION_ID, None, None, None),
        (
            "ddl_activity",
            "ann",
            NOON,
            None,
            UNKNOWN_SESSION_ID,
            None,
            "DROP VIEW",
            "a.v",
        ),
    ]
    folder = str(tmp_path)
    for _ in range(2):
        assert_same_rows(
            upgrade_activity_tables(spark, folder, folder).collect(), expected
        )
    assert read_committed_rows(spark, folder, "connection_key_violation") == []


def test_upgrade_reports_duplicate_keys_and_keeps_their_rows(spark, warehouse, output):
    folder = warehouse(connection_activity=[("ann", NOON, "C", "a.1", None)] * 2)
    assert upgrade_activity_tables(spark, folder, output).count() == 2
    assert read_committed_rows(spark, output, "connection_key_violation") == [
        ("a.1", "C", 2)
    ]
