from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from rollbook.jobs.upkeep import compact_activity, truncate_activity
from rollbook.sources import files, scratch
from rollbook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.tables import read_committed_rows, user


def grant(spark, member, role_col):
    return spark.range(1).select(
        F.lit(member).alias("member_name"), role_col.alias("granted_name")
    )


def test_job_preserves_input_and_outputs_complete_warehouse(spark, warehouse, output):
    warehouse_dir = warehouse(role_base=[user("ann")], role_edge=[("ann", "red")])
    original_paths = sorted(Path(warehouse_dir).rglob("*"))
    store = Warehouse.for_job(spark, warehouse_dir, output)
    original_snapshot = store.snapshot
    store.append("role_edge", grant(spark, "ann", F.lit("blue")))
    store.commit()
    assert sorted(Path(warehouse_dir).rglob("*")) == original_paths
    assert_same_rows(
        read_committed_rows(spark, output, "role_edge"),
        [("ann", "red"), ("ann", "blue")],
    )
    assert_same_rows(
        store.read_added("role_edge", original_snapshot).collect(), [("ann", "blue")]
    )
    assert read_committed_rows(spark, output, "role_base") == [user("ann")]


def test_empty_append_adds_no_path(spark, warehouse, output):
    store = Warehouse.for_job(spark, warehouse(role_edge=[("ann", "red")]), output)
    original_paths = store.snapshot.paths("role_edge")
    store.append("role_edge", store.read("role_edge").filter("member_name = 'bob'"))
    store.commit()
    assert store.snapshot.paths("role_edge") == original_paths


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.write(spark.range(3).coalesce(1), count=F.count("*"))
    (path,) = first_df.inputFiles()
    second_df, metrics = checkpointer.write(
        first_df.filter("id > 0"), count=F.count("*")
    )
    assert not files.exists(spark, path) and second_df.count() == metrics["count"] == 2


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    warehouse_dir = warehouse(role_base=[user("ann")], role_edge=[("ann", "red")])
    store = Warehouse(spark, warehouse_dir)
    store.replace("role_base", store.read("role_base").limit(0))
    store.replace("role_edge", grant(spark, "ann", F.raise_error("disk full")))
    with pytest.raises(Exception, match="disk full"):
        store.commit()
    assert read_committed_rows(spark, warehouse_dir, "role_base") == [user("ann")]
    assert read_committed_rows(spark, warehouse_dir, "role_edge") == [("ann", "red")]


def test_second_commit_from_same_version_is_rejected(spark, warehouse):
    warehouse_dir = warehouse()
    first_writer = Warehouse(spark, warehouse_dir)
    second_writer = Warehouse(spark, warehouse_dir)
    first_writer.append("role_edge", grant(spark, "ann", F.lit("red")))
    second_writer.append("role_edge", grant(spark, "bob", F.lit("red")))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert read_committed_rows(spark, warehouse_dir, "role_edge") == [("ann", "red")]


def test_replace_files_preserves_sibling_files_and_other_directories(
    spark, warehouse, output
):
    store = Warehouse.for_job(spark, warehouse(role_edge=[("ann", "red")]), output)
    one_row_per_file_df = spark.range(0, 3, numPartitions=3)
    store.append(
        "role_edge",
        one_row_per_file_df.selectExpr("id AS member_name", "'old' AS granted_name"),
    )
    store.commit()
    for member in "01":
        (path,) = (
            f
            for f in store.read("role_edge").inputFiles()
            if f"/part-0000{member}" in f
        )
        store.replace_files(
            "role_edge", [unquote(path)], grant(spark, member, F.lit("new"))
        )
        store.commit()
    expected = [("ann", "red"), ("0", "new"), ("1", "new"), ("2", "old")]
    assert_same_rows(read_committed_rows(spark, output, "role_edge"), expected)


def test_in_place_initial_load_preserves_existing_rows(spark, warehouse):
    warehouse_dir = warehouse(role_edge=[("ann", "red")])
    Warehouse.for_job(
        spark, warehouse_dir, warehouse_dir, start_empty=("role_edge",)
    ).commit()
    assert read_committed_rows(spark, warehouse_dir, "role_edge") == [("ann", "red")]


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.short_lived(spark):
        (scratch_path,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        assert files.exists(spark, scratch_path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files.qualify_path(spark, scratch_path).startswith(
        files.qualify_path(spark, checkpoint_dir)
    )
    assert not files.exists(spark, scratch_path)
    assert files.exists(spark, checkpoint_dir)


def test_compaction_preserves_rows_and_truncation_removes_them(spark, tangle, output):
    tables = ("connection_activity", "ddl_activity")
    row_counts = [
        (table, len(read_committed_rows(spark, tangle, table))) for table in tables
    ]
    assert_same_rows(compact_activity(spark, tangle, output).collect(), row_counts)
    for table in tables:
        assert_same_rows(
            read_committed_rows(spark, output, table),
            read_committed_rows(spark, tangle, table),
        )
    assert_same_rows(truncate_activity(spark, tangle, output).collect(), row_counts)
    assert not any(read_committed_rows(spark, output, table) for table in tables)
