"""Exact top-k search by inner product, with the MaxScore method of Turtle and Flood (1995).

A vector is a row with a ``vec_id`` and two integer arrays of equal length: distinct ``terms`` and
their ``weights``, which may be negative. This supports both sparse term weights and embeddings.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A shard's first segment is scored in full to get a threshold; later segments grow geometrically.
_FIRST_SEGMENT_ROWS, _SEGMENT_GROWTH = 512, 16
_MIN_SHARD_POSTINGS = 2**17
_SCORE_LIMIT = 2**62


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert each ``embedding`` to a vector where term i has weight ``floor(scale * embedding[i])``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return embeddings.filter(is_finite).select(
        "vec_id",
        F.transform("embedding", lambda _, index: index).alias("terms"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_postings: int = 2**21,
    block_queries: int = 2**16,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Candidates are hash-partitioned into shards of about ``shard_postings`` weights, which spreads
    copies of a vector evenly, and queries into blocks of about ``block_queries``. Each task
    indexes one shard and streams one query block against it, so neither task memory nor retry
    cost grows with the tables. The per-shard results are then merged.

    Ties go to the smaller ``vec_id``. Vectors that share no term, including empty ones, score 0
    and are still ranked. Rows with a null id, terms or weights are dropped. Duplicate candidates
    are preserved, while queries are deduplicated. The result is empty if either input is empty.
    Other columns are ignored. Raises an error if scores could exceed 2 ** 62.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_postings = candidates.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(num_postings / shard_postings),
        min(num_cores, ceil(num_postings / _MIN_SHARD_POSTINGS)),
    )
    num_blocks = ceil(queries.count() / block_queries) or 1
    sharded_candidates = candidates.select(
        "*", F.lit(False).alias("asks"), _hash_partition_id(num_shards).alias("shard")
    )
    replicated_queries = queries.distinct().select(
        "*",
        F.lit(True).alias("asks"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        sharded_candidates.withColumn("block", _explode_partition_ids(num_blocks))
        .unionByName(
            replicated_queries.withColumn("block", _hash_partition_id(num_blocks))
        )
        .repartitionById(
            num_shards * num_blocks, F.col("shard") * num_blocks + F.col("block")
        )
        .sortWithinPartitions("asks", "vec_id")
        .mapInArrow(
            partial(_search_shard, k=k, skip_own_id=skip_own_id),
            "query_id long, row_hash long, vec_id array<long>, score array<long>",
        )
        .select("query_id", "row_hash", F.inline(F.arrays_zip("vec_id", "score")))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    column_types = {"vec_id": "long", "terms": "array<long>", "weights": "array<long>"}
    typed_df = df.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    )
    return typed_df.dropna().withColumn("row_hash", F.xxhash64(*column_types))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod("row_hash", num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


class Segment:
    """Inverted index over a slice of candidates, with each posting list's min and max weight."""

    def __init__(self, vectors: pa.RecordBatch):
        terms, weights = (
            vectors[name].flatten().to_numpy() for name in ("terms", "weights")
        )
        rows = np.repeat(np.arange(len(vectors)), vectors["terms"].value_lengths())
        nonzero_idx = np.flatnonzero(weights)
        order = nonzero_idx[np.argsort(terms[nonzero_idx], kind="stable")]
        self._ids = vectors["vec_id"].to_numpy()
        self._rows = rows[order]
        self._weights = weights[order]
        self._terms, starts = np.unique(terms[order], return_index=True)
        self._bounds = np.append(starts, len(order))
        self._extremes = np.stack(
            [
                ufunc.reduceat(self._weights, starts)
                for ufunc in (np.minimum, np.maximum)
            ]
        )

    def scoring_at_least(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of exactly the candidates that score at least ``threshold``."""
        posting_lists, cumulative_bounds = self._lists_by_bound(terms, weights)
        # Non-essential lists are those whose combined upper bound is below the threshold.
        num_non_essential = int(np.searchsorted(cumulative_bounds[1:], threshold))
        scores = np.zeros(len(self._ids), np.int64)
        for start, end, weight in posting_lists[num_non_essential:]:
            np.add.at(scores, self._rows[start:end], weight * self._weights[start:end])
        rows = np.flatnonzero(
            scores >= threshold - cumulative_bounds[num_non_essential]
        )
        scores = scores[rows]
        for list_idx in reversed(range(num_non_essential)):
            if not len(rows):
                break
            start, end, weight = posting_lists[list_idx]
            probe_idx = start + self._rows[start : end - 1].searchsorted(rows)
            scores += (
                weight * self._weights[probe_idx] * (self._rows[probe_idx] == rows)
            )
            competitive_idx = np.flatnonzero(
                scores >= threshold - cumulative_bounds[list_idx]
            )
            rows = rows[competitive_idx]
            scores = scores[competitive_idx]
        return self._ids[rows], scores

    def _lists_by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return a query's posting lists and the prefix sums of their score upper bounds.

        Each list is given as (start, end, weight), in ascending order of upper bound.
        """
        _, segment_idx, query_idx = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        extremes = self._extremes[:, segment_idx]
        weights = weights[query_idx]
        if np.abs(extremes * weights.astype(float)).max(axis=0).sum() >= _SCORE_LIMIT:
            raise OverflowError("scores may not fit in 64 bits; use a smaller scale")
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        posting_lists = np.column_stack(
            [self._bounds[segment_idx], self._bounds[segment_idx + 1], weights]
        )[order]
        return posting_lists.tolist(), np.append(0, np.cumsum(upper_bounds[order]))


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Search one shard. ``batches`` must hold its candidates sorted by id, then one query block."""
    candidates, segments = [], None
    for batch in batches:
        queries = batch.filter(batch["asks"])
        if segments is None:
            candidates.append(batch.filter(pc.invert(batch["asks"])))
            if not len(queries):
                continue
            segments = list(_build_segments(pa.concat_batches(candidates)))
        results = [
            _search_segments(segments, query, k, skip_own_id)
            for query in queries.to_pylist()
        ]
        result_arrays = [
            pa.array(column, pa.list_(pa.int64()))
            for column in zip(*results, strict=True)
        ]
        names = ["query_id", "row_hash", "vec_id", "score"]
        yield pa.record_batch(
            [queries["vec_id"], queries["row_hash"], *result_arrays], names
        )


def _build_segments(candidates: pa.RecordBatch) -> Iterator[Segment]:
    start, num_rows = 0, _FIRST_SEGMENT_ROWS
    while start < len(candidates):
        yield Segment(candidates.slice(start, num_rows))
        start = start + num_rows
        num_rows = num_rows * _SEGMENT_GROWTH


def _search_segments(
    segments: list[Segment], query: dict, k: int, skip_own_id: bool
) -> tuple[np.ndarray, np.ndarray]:
    terms = np.array(query["terms"], np.int64)
    weights = np.array(query["weights"], np.int64)
    ids = scores = np.zeros(0, np.int64)
    for segment in segments:
        # Later segments have larger ids, which lose ties, so they must beat the k-th score.
        threshold = scores[-1] + 1 if 0 < k == len(scores) else -_SCORE_LIMIT
        new_ids, new_scores = segment.scoring_at_least(threshold, terms, weights)
        is_eligible = (new_ids != query["vec_id"]) | (not skip_own_id)
        ids = np.append(ids, new_ids[is_eligible])
        scores = np.append(scores, new_scores[is_eligible])
        top_idx = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[top_idx], scores[top_idx]
    return ids, scores
