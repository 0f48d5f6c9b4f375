"""A pair of distributed Bloom filters that track keys seen at least once and at least twice.

Both filters are arrays of 64-bit words, and a key sets four bits of one word. Two pairs merge by
``twice = twice_a | twice_b | (once_a & once_b)`` and ``once = once_a | once_b``, in any order, so
tasks build partial filters that are then merged per shard of words. The filters scale with the
number of keys, and no task ever holds more than one shard of the seen-once filter.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import broadcast_if_small

_BITS_PER_KEY = 4
_SHARD_WORDS = 2**13


def find_duplicate_candidates(
    df: DataFrame, key: str, row_count: int, keys_per_word: int = 4
) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus a few false positives.

    ``row_count`` is the number of rows in ``df`` and determines the filter size. With the default
    ``keys_per_word``, the false positive rate is 1-3% of unique keys.
    """
    key_hash = F.xxhash64(key)
    word = F.shiftrightunsigned(key_hash, 16) % (row_count // keys_per_word + 1)
    # Set one bit in each quarter of the word, so that a key's bits never collide.
    bit_positions = (
        16 * n + F.shiftright(key_hash, 4 * n).bitwiseAND(15)
        for n in range(_BITS_PER_KEY)
    )
    bits = sum(
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    seen_twice = (
        df.select(word.alias("word"), bits.alias("bits"))
        .mapInArrow(
            _build_partial_filters,
            "shard long, words array<long>, once array<long>, twice array<long>",
        )
        .groupBy("shard")
        .applyInArrow(_merge_filters, "filter_word long, filter_bits long")
    )
    in_filter = (word == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(bits) == bits
    )
    return df.join(broadcast_if_small(seen_twice, row_bytes=32), in_filter, "left_semi")


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the words that each batch of keys sets in both filters, grouped by shard."""
    for batch in batches:
        words, word_indices = np.unique(batch["word"].to_numpy(), return_inverse=True)
        bits = np.unpackbits(batch["bits"].to_numpy().view(np.uint8)).view(bool)
        key_indices, bit_positions = np.divmod(np.flatnonzero(bits), 64)
        bit_counts = np.bincount(
            64 * word_indices[key_indices] + bit_positions, minlength=64 * len(words)
        )
        seen_once, seen_twice = (
            np.packbits(bit_counts >= min_count).view(np.int64) for min_count in (1, 2)
        )
        shards, shard_starts = np.unique(words // _SHARD_WORDS, return_index=True)
        offsets = np.append(shard_starts, len(words))
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (words, seen_once, seen_twice)
        ]
        yield pa.record_batch([shards, *arrays], ["shard", "words", "once", "twice"])


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one shard's partial filters and yield seen-twice words with enough bits to match a key."""
    seen_once, seen_twice = np.zeros((2, _SHARD_WORDS), np.int64)
    for batch in batches:
        first_word = batch["shard"][0].as_py() * _SHARD_WORDS
        for partial_filter in zip(
            batch["words"], batch["once"], batch["twice"], strict=True
        ):
            words, partial_once, partial_twice = (
                cell.values.to_numpy() for cell in partial_filter
            )
            indices = words - first_word
            seen_twice[indices] |= partial_twice | (seen_once[indices] & partial_once)
            seen_once[indices] |= partial_once
    indices = np.flatnonzero(
        np.bitwise_count(seen_twice.view(np.uint64)) >= _BITS_PER_KEY
    )
    yield pa.record_batch(
        {"filter_word": first_word + indices, "filter_bits": seen_twice[indices]}
    )
