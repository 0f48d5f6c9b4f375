"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm.frames import (
    join_as_struct,
    document_key,
    broadcast_if_small,
    temp_column_name,
    map_text_batches,
)
from rollbook.llm.hamming import find_spanning_edges
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import with_group_min
from rollbook.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, a long in which a bit is set if over half of the shingle hashes set it.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    words, joined by spaces, is hashed with XXH64 and seed 42. A text with fewer words forms a
    single shingle; a null text or one with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_text_batches(docs, fingerprint_fn, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Fingerprints are deduplicated
    before the search, so exact duplicates only add hashing cost.

    Null texts and texts with no words are near duplicates of each other. Texts are never
    truncated, and duplicate rows are preserved. Rows with a null id are grouped like any other;
    ``component_id`` is null only if no member has an id. Other columns are ignored, and empty
    input gives an empty result.
    """
    return _group_documents(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        F.col("leader.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text.
    """
    is_leader = F.col("document") == F.col("leader.document")
    duplicates, metrics = materialize_with_metrics(
        _group_documents(docs, shingle_words, max_distance)
        .groupBy("document", is_leader.alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1)),
        repeated_leaders=F.count_if("stays"),
    )
    duplicate_col = temp_column_name()
    flagged_docs = join_as_struct(
        docs,
        document_key(),
        broadcast_if_small(duplicates, row_bytes=128),
        duplicate_col,
    )
    deduped_docs = flagged_docs.filter(F.col(duplicate_col).isNull())
    if metrics["repeated_leaders"]:
        deduped_docs = deduped_docs.union(
            flagged_docs.filter(F.col(duplicate_col)["stays"]).dropDuplicates(
                [duplicate_col]
            )
        )
    return deduped_docs.drop(duplicate_col)


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and group representative (``leader``)."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    fingerprinted_docs = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text")
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("lacks_id"), "document")
    fingerprint_groups = fingerprinted_docs.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    fingerprints, metrics = materialize_with_metrics(
        fingerprint_groups, count=F.count("*")
    )
    edges = materialize(
        find_spanning_edges(fingerprints, metrics["count"], max_distance).distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component_members = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    leader_lookup = (
        with_group_min(materialize(component_members), ["component"], "first", "leader")
        .filter((F.col("copies") > 1) | (F.col("leader") != F.col("first")))
        .select("fingerprint", "leader")
    )
    return fingerprinted_docs.join(
        broadcast_if_small(leader_lookup, row_bytes=96), "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", sort_key))


def _compute_fingerprints(
    texts: list[str], shingle_words: int
) -> dict[str, np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        # On bytes, lower() and split() only act on ASCII characters.
        words = text.encode().lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(_SEED),
        )
        bit_votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
        majority_bits[row] = bit_votes > 0
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}
