"""Copy-on-write upserts whose cost scales with batch size rather than table size."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import filter_to_batch_ranges
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


class BatchUpsert:
    """Finds and replaces the target rows that match a batch on ``key``.

    ``sort_column`` is the key column that each file is sorted by. This enables data skipping when
    a batch covers a narrow range of its values.
    """

    def __init__(
        self,
        store: Warehouse,
        table: str,
        batch: DataFrame,
        key: list[str],
        sort_column: str,
    ):
        self._store = store
        self._table = table
        self._order = sort_column
        self._located = None
        self.matched = store.read(table)
        if store.snapshot.paths(table):
            target = self.matched.select("*", "_metadata.file_path")
            candidates = filter_to_batch_ranges(target, batch, sort_column)
            matches = candidates.join(batch.select(*key).distinct(), key, "left_semi")
            self._located = materialize(matches.select(*target.columns))
            self.matched = self._located.drop("file_path")

    def upsert(self, updates: DataFrame) -> None:
        """Stage ``updates`` to replace all matched rows, rewriting only files with stale rows."""
        store = self._store
        table = self._table
        columns = self.matched.columns
        updates = updates.select(
            *(F.col(name).cast(dtype) for name, dtype in self.matched.dtypes)
        )
        if self._located is None:
            store.append(table, updates.sortWithinPartitions(self._order))
            return
        row_struct = F.struct(*columns).alias("row")
        file_path = F.col("file_path")
        diff = materialize(
            self._located.select(row_struct, file_path)
            .join(updates.select(row_struct, F.lit(True).alias("stays")), "row", "full")
            .filter(file_path.isNull() | F.col("stays").isNull())
        )
        inserts = diff.filter(file_path.isNull()).select("row.*")
        deletes = diff.filter(file_path.isNotNull())
        stale_paths = [
            unquote(uri) for (uri,) in deletes.select(file_path).distinct().collect()
        ]
        if stale_paths:
            unchanged = (
                store.read_paths(table, stale_paths)
                .select(row_struct)
                .join(deletes, "row", "left_anti")
            )
            # Sort by the other columns too, so a hot key can be split across partitions.
            rewritten = (
                unchanged.select("row.*").union(inserts).orderBy(self._order, *columns)
            )
            store.replace_files(table, stale_paths, rewritten)
        else:
            store.append(table, inserts.sortWithinPartitions(self._order))
