"""Hamming-distance similarity join for 64-bit fingerprints, using a Gray-order hierarchical index.

Spark partitions the fingerprints into cells so that every pair within the distance threshold shares
at least one cell. Each task then indexes its cells following Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015), and probes the index with
every fingerprint.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import broadcast_if_small

_FANOUT = 4
# Target bucket size, and the maximum number of buckets a fingerprint is replicated to to reach it.
_BUCKET_SIZE, _MAX_BUCKETS_EACH = 1024, 128
# Number of fingerprint-to-node comparisons per vectorized batch.
_STEP = 2**16


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    slice_size: int = 2**16,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each connected component of similar fingerprints.

    ``fingerprints`` holds ``num_fingerprints`` distinct values of ``fingerprint``. Two are adjacent
    if they differ in at most ``max_distance`` bits. Each cell emits at most one edge per
    fingerprint, so dense components never expand to all pairs. To handle skew, buckets larger than
    twice ``slice_size`` are salted into slices of that size, and each pair of slices forms a cell.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprint = F.col("fingerprint")
    bucket_keys = (
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
        for mask in build_bucket_masks(num_fingerprints, max_distance)
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .filter(F.col("slices") > 2)
    )
    salt = F.pmod(F.xxhash64(fingerprint), F.col("slices"))
    other_salts = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), salt)
    salted_keys = F.transform(
        other_salts,
        lambda other: F.xxhash64(
            "bucket", F.least(salt, other), F.greatest(salt, other)
        ),
    )
    return (
        bucketed.join(
            broadcast_if_small(skewed_buckets, row_bytes=32), "bucket", "left"
        )
        .select(
            F.explode(F.coalesce(salted_keys, F.array("bucket"))).alias("cell"),
            "fingerprint",
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_link_cells, max_distance=max_distance), "a long, b long")
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any pair within ``max_distance`` matches under at least one.

    The bits are split into blocks, and such a pair differs in at most ``max_distance`` of them.
    Larger inputs use more, smaller blocks, which widens the masks and keeps buckets small.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints > _BUCKET_SIZE * 2 ** (64 - 64 * max_distance / num_blocks)
        and comb(num_blocks + 1, max_distance) <= _MAX_BUCKETS_EACH
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _IndexLevel(NamedTuple):
    """One level of a ``GrayIndex``.

    Node i has leaf bounds ``leaves[i:i + 2]`` and child bounds ``children[i:i + 2]`` in the level
    below. All its leaves match ``pattern`` under ``mask``, which excludes its ancestors' bits.
    """

    mask: np.ndarray
    pattern: np.ndarray
    leaves: np.ndarray
    children: np.ndarray


class GrayIndex:
    """Hierarchical index with one tree per cell, whose leaves are fingerprints in Gray order.

    Adjacent leaves share many bits, and each bit is stored once, in the highest node whose leaves
    all share it. A search accumulates Hamming distance as it descends, pruning entire subtrees.
    """

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.prints = fingerprints[order]
        self._trees = np.unique(cells[order], return_inverse=True)[1]
        tree_ids = self._trees
        leaves = np.arange(len(order) + 1)
        level = _IndexLevel(~np.zeros_like(fingerprints), self.prints, leaves, leaves)
        self._levels = []
        while len(tree_ids) > tree_ids[-1] + 1:
            offset_in_tree = np.arange(len(tree_ids)) - np.searchsorted(
                tree_ids, tree_ids
            )
            starts = np.flatnonzero(offset_in_tree % _FANOUT == 0)
            children = np.append(starts, len(tree_ids))
            shared_ones = np.bitwise_and.reduceat(level.pattern & level.mask, starts)
            shared_mask = shared_ones | np.bitwise_and.reduceat(
                ~level.pattern & level.mask, starts
            )
            parent_mask = np.repeat(shared_mask, np.diff(children))
            self._levels.append(level._replace(mask=level.mask & ~parent_mask))
            tree_ids = tree_ids[starts]
            level = _IndexLevel(
                shared_mask, shared_ones, level.leaves[children], children
            )
        self._levels.append(level)

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the lowest leaf index of its connected component within its cell.

        Each leaf is compared only with earlier leaves, skipping subtrees already in its component.
        """
        labels = run_ids = np.arange(len(self.prints))
        stack = [
            (
                len(self._levels) - 1,
                labels,
                self._trees,
                np.zeros(len(labels), np.uint8),
            )
        ]
        while stack:
            height, probes, nodes, distances = stack.pop()
            level = self._levels[height]
            diff_bits = (self.prints[probes] ^ level.pattern[nodes]) & level.mask[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            first = level.leaves[nodes]
            last = level.leaves[nodes + 1] - 1
            connected = (labels[first] == labels[probes]) & (
                run_ids[first] == run_ids[last]
            )
            candidates = np.flatnonzero(
                (distances <= max_distance) & (first < probes) & ~connected
            )
            if height:
                child_start = level.children[nodes[candidates]]
                child_end = level.children[nodes[candidates] + 1]
                parents, offsets = np.nonzero(
                    np.arange(_FANOUT) < (child_end - child_start)[:, None]
                )
                frontier = (
                    probes[candidates][parents],
                    child_start[parents] + offsets,
                    distances[candidates][parents],
                )
                for start in reversed(range(0, len(parents), _STEP)):
                    stack.append(
                        (
                            height - 1,
                            *(array[start : start + _STEP] for array in frontier),
                        )
                    )
            elif len(candidates):
                labels = _union_groups(labels, probes[candidates], nodes[candidates])
                run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        return labels


def _union_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each (left, right) pair, labelling each by its smallest member."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        index = GrayIndex(
            batch["cell"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
        )
        fingerprints = index.prints.view(np.int64)
        labels = index.groups(max_distance)
        component_min = fingerprints.copy()
        np.minimum.at(component_min, labels, fingerprints)
        needs_edge = fingerprints != component_min[labels]
        yield pa.record_batch(
            {"a": fingerprints[needs_edge], "b": component_min[labels[needs_edge]]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    buffer = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        if last_cell_start := np.searchsorted(cells, cells[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_cell_start)])
            buffer = []
        buffer.append(batch.slice(last_cell_start))
    if buffer:
        yield pa.concat_batches(buffer)
