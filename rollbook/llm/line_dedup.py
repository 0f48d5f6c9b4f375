"""Remove boilerplate lines, such as menus and licence notices, that appear in many documents."""

from collections import defaultdict
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bloom import find_duplicate_candidates
from rollbook.llm.frames import (
    join_as_struct,
    document_key,
    broadcast_if_small,
    temp_column_name,
    map_text_batches,
)
from rollbook.sources.scratch import materialize, materialize_with_metrics

_DIGEST_BYTES = 32


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_key_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from ``text`` the lines whose key occurs in at least ``min_documents`` rows.

    Lines are split on line feeds. The key is the line with surrounding ASCII whitespace stripped
    and A-Z lowercased. Keys shorter than ``min_key_length`` code points are never dropped. With
    ``keep_first``, a key's first occurrence in the document with the lowest ``doc_id`` is kept.
    Adds ``n_lines`` (counted before deduplication) and ``n_dropped``.

    Two Bloom filters select duplicate candidates. Only candidates are shuffled, to get exact counts
    and first occurrences, and long keys are replaced by their SHA-256 digest. Counts are partially
    aggregated before the shuffle, so a line found in every document does not become a hot key.

    All rows are preserved. A null or empty text counts as one empty line, and null stays null. A
    text with all lines removed becomes empty. Long texts are not truncated. Duplicate rows each
    count as a document and get the same result. Null ids sort first, and the text hash breaks ties.
    """
    if min_documents < 2:
        raise ValueError("a line repeats only if it is in at least two documents")
    line_keys, metrics = materialize_with_metrics(
        _explode_line_keys(docs, min_key_length), count=F.count("*")
    )
    candidates = materialize(
        find_duplicate_candidates(line_keys, "key", metrics["count"])
    )
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(F.count("*").alias("documents"), F.min("document").alias("first"))
        .filter(F.col("documents") >= min_documents)
        .select("key", F.when(F.lit(keep_first), F.col("first")).alias("spared"))
    )
    all_but_first = F.slice("numbers", 2, F.size("numbers"))
    drop_indices = F.when(
        F.col("document") == F.col("spared"), all_but_first
    ).otherwise(F.col("numbers"))
    lines_to_drop = (
        candidates.join(broadcast_if_small(duplicate_keys, row_bytes=128), "key")
        .groupBy("document")
        .agg(F.flatten(F.collect_set(drop_indices)).alias("numbers"))
    )
    return _remove_lines(
        docs, broadcast_if_small(lines_to_drop, row_bytes=128 + 4 * F.size("numbers"))
    )


def _explode_line_keys(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return one row per document and key, with the matching line indices in ``numbers``."""
    keyed_docs = map_text_batches(
        docs.select(document_key().alias("document"), "text"),
        partial(_compute_line_keys, min_key_length=min_key_length),
        "keys array<struct<key binary, numbers array<int>>>",
    )
    return keyed_docs.select("document", F.inline("keys"))


def _compute_line_keys(texts: list[str], min_key_length: int) -> dict[str, list]:
    keys_per_text = []
    for text in texts:
        indices_by_key = defaultdict(list)
        # On bytes, lower() and strip() only affect ASCII characters.
        for index, line in enumerate(text.encode().lower().split(b"\n")):
            key = line.strip()
            if len(key) >= 4 * min_key_length or len(key.decode()) >= min_key_length:
                indices_by_key[
                    key if len(key) < _DIGEST_BYTES else sha256(key).digest()
                ].append(index)
        keys_per_text.append(list(indices_by_key.items()))
    return {"keys": keys_per_text}


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    drop_col = temp_column_name()
    lines_col = temp_column_name()
    drop_indices = F.coalesce(F.col(drop_col)["numbers"], F.array())
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_indices
    )
    cleaned_text = F.array_join(
        F.transform(keep_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    is_changed = (F.size(drop_indices) > 0) & F.col("text").isNotNull()
    output_columns = {
        "text": F.when(is_changed, cleaned_text).otherwise(F.col("text")),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(drop_indices).cast("long"),
    }
    return (
        join_as_struct(docs, document_key(), lines_to_drop, drop_col)
        .withColumn(lines_col, F.split(F.coalesce("text", F.lit("")), "\n"))
        .withColumns(output_columns)
        .drop(drop_col, lines_col)
    )
