"""A directory of Parquet tables with atomic multi-table commits."""

from dataclasses import asdict, dataclass, field
from functools import partial
from json import dumps, loads
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.session import run_concurrently
from rollbook.sources import files, scratch
from rollbook.sources.schemas import SOURCE_TABLES, TABLES


@dataclass
class Snapshot:
    """The data paths of each table and the progress of restartable jobs.

    Unmodified source tables are not listed; they are read from ``source_dir``.
    """

    source_dir: str
    tables: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, object] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        """Return the table's data files and directories."""
        source_paths = (
            [f"{self.source_dir}/{table}.parquet"] if table in SOURCE_TABLES else []
        )
        return self.tables.get(table, source_paths)


class Warehouse:
    """Reads the tables in a directory and commits multi-table changes atomically.

    Data is never overwritten. Each change is written to a new directory, then a small manifest in
    ``_commits`` lists the paths of every table. A run that stops before writing the manifest has
    no visible effect. If two runs start from the same version, only one can commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.version = self._latest_version()
        self.snapshot = (
            self.snapshot_at(self.version) if self.version else Snapshot(self.folder)
        )
        self._changes: dict[str, tuple[DataFrame, list[str]]] = {}

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        start_empty: tuple[str, ...] = (),
    ) -> Self:
        """Open the warehouse that a job commits to.

        A new ``output_dir`` starts as a shallow clone of ``data_dir``, except for the tables in
        ``start_empty``. A previously used one, or ``data_dir`` itself, resumes from its current
        state. Without ``output_dir``, the job is a dry run in scratch storage.
        """
        store = cls(spark, output_dir or scratch.new_scratch_path(spark))
        if store.version == 0 and store.folder != files.qualify_path(spark, data_dir):
            base_snapshot = cls(spark, data_dir).snapshot
            empty_tables = {table: [] for table in start_empty}
            store.snapshot = Snapshot(
                base_snapshot.source_dir, base_snapshot.tables | empty_tables
            )
        return store

    def draft(self) -> Self:
        """Return a shallow clone for staging job steps that must be published atomically."""
        staging_store = type(self)(self.spark, scratch.new_scratch_path(self.spark))
        staging_store.snapshot = Snapshot(
            self.snapshot.source_dir, self.snapshot.tables
        )
        return staging_store

    def read(self, table: str) -> DataFrame:
        """Read the table at the current snapshot. Later commits do not affect the DataFrame."""
        return self.read_paths(table, self.snapshot.paths(table))

    def read_added(self, table: str, since: Snapshot) -> DataFrame:
        """Read the rows appended to the table since an earlier snapshot."""
        seen = set(since.paths(table))
        return self.read_paths(
            table, [p for p in self.snapshot.paths(table) if p not in seen]
        )

    def read_paths(self, table: str, paths: list[str]) -> DataFrame:
        """Read the given files and directories with the table's schema."""
        return (
            self.spark.read.schema(TABLES[table]).parquet(*paths)
            if paths
            else self.empty(table)
        )

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        schema = StructType.fromDDL(TABLES[table])
        nulls = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return self.spark.range(1).limit(0).select(*nulls)

    def append(self, table: str, df: DataFrame) -> None:
        """Stage an append to the table for the next commit."""
        self._stage(table, df, self.snapshot.paths(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Stage a full replacement of the table for the next commit."""
        self._stage(table, df, [])

    def replace_files(self, table: str, stale_paths: list[str], df: DataFrame) -> None:
        """Stage a replacement of the files in ``stale_paths`` for the next commit."""
        removed = {files.qualify_path(self.spark, path) for path in stale_paths}
        affected_dirs = {path.rpartition("/")[0] for path in removed}
        retained_paths = []
        for path in self.snapshot.paths(table):
            parts = (
                files.list_data_paths(self.spark, path)
                if path in affected_dirs
                else [path]
            )
            retained_paths += [part for part in parts if part not in removed]
        self._stage(table, df, retained_paths)

    def commit(self, **progress: object) -> None:
        """Write the staged changes concurrently, then publish them along with ``progress``."""
        changes, self._changes = self._changes, {}
        version = self.version + 1

        def write_table(table: str) -> tuple[str, list[str]]:
            df, retained_paths = changes[table]
            new_path = f"{self.folder}/{table}/{version:08d}-{uuid4().hex}"
            observation = Observation()
            df.observe(observation, F.count("*").alias("rows")).write.parquet(new_path)
            # Omit empty writes so that runs with no new data do not grow the table's path list.
            return table, (
                [*retained_paths, new_path]
                if observation.get["rows"]
                else retained_paths
            )

        updated_paths = dict(
            run_concurrently(
                self.spark, (partial(write_table, table) for table in changes)
            )
        )
        base = self.snapshot
        snapshot = Snapshot(
            base.source_dir, base.tables | updated_paths, base.progress | progress
        )
        files.write_text_atomically(
            self.spark, self._commit_file(version), dumps(asdict(snapshot), indent=1)
        )
        self.version, self.snapshot = version, snapshot

    def snapshot_at(self, version: int) -> Snapshot:
        """Load the snapshot for the given commit version."""
        return Snapshot(
            **loads(files.read_text(self.spark, self._commit_file(version)))
        )

    def appended_to_since(self, bookmark: str, *tables: str) -> Snapshot | None:
        """Return the snapshot at version ``progress[bookmark]``, as a base for incremental reads.

        Returns None if the bookmark is missing or any of the tables has since been rewritten.
        """
        version = self.snapshot.progress.get(bookmark)
        if not version:
            return None
        base = self.snapshot_at(version)
        is_append_only = all(
            set(base.paths(t)) <= set(self.snapshot.paths(t)) for t in tables
        )
        return base if is_append_only else None

    def _stage(self, table: str, df: DataFrame, retained_paths: list[str]) -> None:
        if table in self._changes:
            raise ValueError(f"a commit can change {table} only once")
        schema = StructType.fromDDL(TABLES[table])
        conformed = df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )
        self._changes[table] = (conformed, retained_paths)

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        commits_dir = f"{self.folder}/_commits"
        names = (
            files.list_entry_names(self.spark, commits_dir)
            if files.exists(self.spark, commits_dir)
            else []
        )
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )
