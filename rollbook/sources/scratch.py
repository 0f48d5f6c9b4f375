"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.session import run_concurrently
from rollbook.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path. By default, its data is kept until the application exits."""
    return f"{_scope.get() or _get_app_scratch_dir(spark, _get_scratch_root(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics: it broadcasts the result
    only if it is small, which avoids shuffling the other side of the join.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


class IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self):
        self._latest = None

    def write(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint with ``materialize_with_metrics``. The previous result becomes unreadable."""
        previous_path, self._latest = self._latest, new_scratch_path(rows.sparkSession)
        with _scratch_scope(self._latest):
            result = materialize_with_metrics(rows, **metrics)
        if previous_path:
            _delete_scratch_dir(rows.sparkSession, previous_path)
        return result


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not leak storage."""
    scope_dir = new_scratch_path(spark)
    try:
        with _scratch_scope(scope_dir):
            yield
    finally:
        _delete_scratch_dir(spark, scope_dir)


@contextmanager
def _scratch_scope(folder: str) -> Iterator[None]:
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


@cache
def _get_app_scratch_dir(spark: SparkSession, root: str) -> str:
    app_dir = f"{root.rstrip('/')}/rollbook-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir
