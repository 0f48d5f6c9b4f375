"""Detect benchmark contamination in training documents using word-level fuzzy matching.

An item that allows k edits is split into k + 1 segments. Any passage within k edits of the item
contains at least one segment unchanged, so edit distance only needs to be computed around exact
segment matches. Candidates are verified with the bit-parallel algorithm of Myers (1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    join_as_struct,
    document_key,
    broadcast_if_small,
    temp_column_name,
    sanitized_text,
    map_text_batches,
)
from rollbook.llm.text import TextBatch, WordBatch
from rollbook.operators.joins import union_all
from rollbook.sources.scratch import materialize

_MATCHES_SCHEMA = (
    "matches array<struct<item_id long, distance int, start int, end int>>"
)
_SEGMENT_HASH_BASE = 0x100000001B3
_PREFILTER_BITS = 20


def with_benchmark_matches(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2, block_chars: int = 2**22
) -> DataFrame:
    """Add ``matches``, the benchmark items found in each ``text``, and a ``contaminated`` flag.

    ``items`` has an integer ``item_id`` and a ``text``. Texts are compared word by word, ignoring
    case, whitespace and punctuation. An item of n words matches a passage within
    ``floor(error_rate * n)`` word insertions, deletions or substitutions. Each match contains the
    ``item_id``, the minimum ``distance``, and the passage's ``start`` and ``end`` offsets in code
    points. Ties go to the passage that ends first. Matches are sorted by ``item_id``.

    The item index is shipped to the executors, so documents are not shuffled. A benchmark larger
    than ``block_chars`` code points is split into blocks of about that size, with one scan each.

    All rows are preserved, including duplicates and rows with null ids. Documents and items whose
    text is null or has no words never match, nor do items with a null id. Items that share an id
    are treated as variants of one item. Texts are never truncated. An empty benchmark produces no
    matches.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = (
        items.select(F.col("item_id").cast("long"), sanitized_text())
        .dropna()
        .distinct()
    )
    num_blocks = ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / block_chars
    )

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id"), num_blocks) == block
        ).collect()
        return map_text_batches(
            df, _SegmentIndex(block_items, error_rate).search, _MATCHES_SCHEMA
        )

    if num_blocks == 1:
        matched = search_block(docs, 0)
    else:
        keyed_docs = docs.select(document_key().alias("document"), "text")
        hits_col = temp_column_name()
        hit = F.explode("matches").alias("hit")
        hits = (
            materialize(search_block(keyed_docs, n).select("document", hit))
            for n in range(num_blocks)
        )
        hits_by_doc = (
            union_all(*hits).groupBy("document").agg(F.collect_set("hit").alias("hits"))
        )
        hits_by_doc = broadcast_if_small(
            hits_by_doc, row_bytes=128 + 48 * F.size("hits")
        )
        matches = F.coalesce(F.sort_array(F.col(hits_col)["hits"]), F.array())
        matched = join_as_struct(docs, document_key(), hits_by_doc, hits_col)
        matched = matched.withColumn("matches", matches).drop(hits_col)
    return matched.withColumn("contaminated", F.size("matches") > 0)


def expand_with_long_lines(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line with at least ``min_words`` words as an extra variant of its item.

    This detects partial items in documents that have already had some lines removed.
    """
    lines = F.split("text", "\n")
    long_lines = F.filter(
        lines, lambda line: F.regexp_count(line, F.lit(r"\S+")) >= min_words
    )
    variants = F.array_union(F.array("text"), long_lines)
    return items.select("item_id", F.explode(variants).alias("text"))


def find_best_substring_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring and its earliest end offset.

    The current column of the edit matrix is stored as two bit vectors of +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


class _SegmentIndex:
    """Inverted index over a block of benchmark items, keyed by segment hash."""

    def __init__(self, items: Sequence[tuple[int, str]], error_rate: float):
        words = WordBatch(TextBatch([text for _, text in items]))
        self._items = []
        self._uses = defaultdict(list)
        self._lengths = set()
        for (item_id, _), (start, end) in zip(
            items, pairwise(words.bounds), strict=True
        ):
            if pattern := words.hashes[start:end].tolist():
                self._add(item_id, pattern, budget=int(error_rate * len(pattern)))
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[
            [segment_hash >> (64 - _PREFILTER_BITS) for segment_hash in self._uses]
        ] = True

    def _add(self, item_id: int, pattern: list[int], budget: int) -> None:
        boundaries = (len(pattern) * i // (budget + 1) for i in range(budget + 2))
        for start, end in pairwise(boundaries):
            segment_hash = 0
            for word_hash in pattern[start:end]:
                segment_hash = (segment_hash * _SEGMENT_HASH_BASE + word_hash) % 2**64
            self._uses[segment_hash].append((len(self._items), start))
            self._lengths.add(end - start)
        self._items.append((item_id, pattern, budget))

    def search(self, texts: list[str]) -> dict[str, list]:
        """Return the best match per item for each text."""
        words = WordBatch(TextBatch(texts))
        best = [{} for _ in texts]
        for (text_idx, item_idx), starts in self._hits(words).items():
            item_id, pattern, budget = self._items[item_idx]
            text_start, text_end = words.bounds[text_idx : text_idx + 2]
            for start, stop in _merge_candidate_ranges(
                starts, before=budget, after=len(pattern) + budget
            ):
                start = max(start, text_start)
                window = words.hashes[start : min(stop, text_end)].tolist()
                distance, end = find_best_substring_match(pattern, window)
                if distance <= budget:
                    _, length = find_best_substring_match(
                        pattern[::-1], window[:end][::-1]
                    )
                    char_start, char_end = words.offsets(
                        start + end - length, start + end - 1
                    )
                    match = distance, char_end, char_start
                    best[text_idx][item_id] = min(
                        match, best[text_idx].get(item_id, match)
                    )
        return {
            "matches": [
                [
                    (item_id, d, start, end)
                    for item_id, (d, end, start) in sorted(matches.items())
                ]
                for matches in best
            ]
        }

    def _hits(self, words: WordBatch) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the start word indices implied by exact segment matches."""
        starts = defaultdict(set)
        ngram_hashes = np.zeros(len(words.hashes) + 1, np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(_SEGMENT_HASH_BASE)
                + words.hashes[length - 1 :]
            )
            if length in self._lengths:
                buckets = (ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
                candidates = np.flatnonzero(self._sieve[buckets])
                for start, segment_hash in zip(
                    candidates.tolist(), ngram_hashes[candidates].tolist(), strict=True
                ):
                    for item_idx, offset in self._uses.get(segment_hash, ()):
                        starts[words.owners[start], item_idx].add(start - offset)
        return starts


def _merge_candidate_ranges(
    positions: set[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows around the positions so repetitive text is verified only once."""
    first, *rest = sorted(positions)
    start, stop = first - before, first + after
    for position in rest:
        if position - before > stop:
            yield start, stop
            start = position - before
        stop = position + after
    yield start, stop
