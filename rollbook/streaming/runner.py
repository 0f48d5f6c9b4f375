"""Read tables as streams and commit each micro-batch to a warehouse exactly once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from os.path import commonprefix
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import new_scratch_path, short_lived
from rollbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Polling interval and micro-batch size for a stream.

    With an ``interval``, such as ``"5 minutes"``, the stream runs until stopped, sleeping that long
    between polls. Without one, it exits after processing all available input. ``max_files`` limits
    the number of files per trigger.
    """

    interval: str | None = None
    max_files: int = 1000


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that commits to the warehouse ``store``.

    ``select`` combines the ``inputs`` streams into one, and ``stage`` stages the warehouse changes
    for each micro-batch.

    An input includes both files that arrive in its source directory and files committed by jobs.
    If it is rewritten, for example by compaction, the stream reprocesses all input. The ``totals``
    tables are truncated first to avoid double counting.
    """

    name: str
    store: Warehouse
    inputs: Sequence[str]
    select: Callable[..., DataFrame]
    stage: Callable[[DataFrame], None]
    totals: Sequence[str] = ()

    def run(self, data_dir: str, pace: Pace) -> None:
        """Stream the input tables from the warehouse at ``data_dir``."""
        while True:
            paths = {table: self._paths(data_dir, table) for table in self.inputs}
            self._take_up(paths)
            self._catch_up(
                self.select(*(self._read(t, paths[t], pace) for t in self.inputs))
            )
            if pace.interval is None:
                return
            delay = F.timestamp_seconds(F.lit(0)) + F.lit(pace.interval).cast(
                "interval"
            )
            sleep(self.store.spark.range(1).select(delay.cast("double")).first()[0])

    def _paths(self, data_dir: str, table: str) -> list[str]:
        """Return the table's paths, preferring ``store`` once a job has written the table there."""
        store_paths = self.store.snapshot.paths(table)
        if any(
            path.startswith(f"{self.store.folder}/{table}/") for path in store_paths
        ):
            return store_paths
        return Warehouse(self.store.spark, data_dir).snapshot.paths(table)

    def _take_up(self, paths: dict[str, list[str]]) -> None:
        """Record the input paths, resetting the stream if previously seen paths were removed."""
        store = self.store
        progress = self.store.snapshot.progress.get(self.name)
        fingerprints = {
            table: [len(table_paths), _hash_paths(table_paths)]
            for table, table_paths in paths.items()
        }
        if progress and all(
            _hash_paths(paths.get(t, [])[:n]) == digest
            for t, (n, digest) in progress["seen"].items()
        ):
            if fingerprints != progress["seen"]:
                store.commit(**{self.name: progress | {"seen": fingerprints}})
            return
        for table in self.totals:
            if store.snapshot.paths(table):
                store.replace(table, store.empty(table))
        store.commit(
            **{
                self.name: {
                    "since": store.version + 1,
                    "batch": -1,
                    "seen": fingerprints,
                }
            }
        )

    def _read(self, table: str, paths: list[str], pace: Pace) -> DataFrame:
        reader = self.store.spark.readStream.schema(TABLES[table])
        # With the default maxFileAge, Spark skips files a week older than the newest it has seen.
        reader = reader.options(maxFilesPerTrigger=pace.max_files, maxFileAge="36500d")
        return reader.parquet(_pattern(paths or [f"{self.store.folder}/{table}/none"]))

    def _catch_up(self, stream: DataFrame) -> None:
        start_version = self.store.snapshot.progress[self.name]["since"]
        writer = stream.writeStream.outputMode("update").foreachBatch(self._commit)
        checkpoint = f"{self.store.folder}/_streams/{self.name}-{start_version}"
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently, recording its ID so that replays are skipped."""
        store = self.store
        progress = self.store.snapshot.progress[self.name]
        with short_lived(store.spark):
            # The write evaluates the batch exactly once, which a stateful query requires even for
            # skipped batches. Read the copy outside the stream's session to use adaptive execution.
            batch_path = new_scratch_path(store.spark)
            batch.write.parquet(batch_path)
            if batch_id > progress["batch"]:
                self.stage(store.spark.read.schema(batch.schema).parquet(batch_path))
                store.commit(**{self.name: progress | {"batch": batch_id}})


def _hash_paths(paths: list[str]) -> str:
    return sha256("\n".join(paths).encode()).hexdigest()


def _pattern(paths: list[str]) -> str:
    """Build a single glob that matches exactly the given files and directories."""
    escaped_paths = [re.sub(r"[][{}*?,\\]", r"\\\g<0>", path) for path in paths]
    root = commonprefix(escaped_paths).rpartition("/")[0]
    if not root or root.endswith(":/"):
        raise ValueError("a stream needs all files of a table on one file system")
    return f"{root}/{{{','.join(path[len(root) + 1 :] for path in escaped_paths)}}}"
