"""Test SimHash against a reference implementation and the index against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from rollbook.llm.hamming import (
    GrayIndex,
    build_bucket_masks,
    gray_rank,
    find_spanning_edges,
)
from rollbook.llm.queries import near_duplicate_report
from rollbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.tables import read_rows


def fingerprint(text):
    normalized = "".join(
        " " if c in "\t\n\v\f\r" else c.lower() if c <= "Z" else c for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_component_labels(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return [min(component) for component in components]


def brute_force_clusters(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return min_component_labels(
        len(fingerprints), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def generate_clustered_fingerprints(seed):
    """Generate isolated fingerprints, chains of 1-5 bit flips and a cluster varying in 14 bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints[-50:]) ^ flip_mask)
    return list(
        {
            0,
            2**64 - 1,
            *fingerprints,
            *(fingerprints[0] ^ rng.getrandbits(14) for _ in range(700)),
        }
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(99), 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_index_finds_all_edges_within_buckets_and_none_across(max_distance):
    fingerprints = np.array(generate_clustered_fingerprints(max_distance), np.uint64)
    index = GrayIndex(np.repeat([-5, 8], len(fingerprints)), np.tile(fingerprints, 2))
    count = len(fingerprints)
    expected = brute_force_clusters(index.prints[:count], max_distance)
    assert index.groups(max_distance).tolist() == expected + [
        count + label for label in expected
    ]


@pytest.mark.parametrize(("count", "masks"), [(10, 5), (10**8, 15), (10**11, 35)])
def test_any_four_bit_flips_leave_at_least_one_mask_intact(count, masks):
    bucket_masks = np.array(build_bucket_masks(count, 4)).view(np.uint64)
    flip_masks = np.array(
        [sum(bits) for bits in combinations([2**n for n in range(40, 64)], 4)], "u8"
    )
    assert (
        len(bucket_masks) == masks
        and (flip_masks[:, None] & bucket_masks == 0).any(axis=1).all()
    )


@pytest.mark.parametrize(("count", "slice_size"), [(2000, 15), (10**8, 2**16)])
def test_slicing_and_wider_masks_preserve_connected_components(
    spark, as_if_large, count, slice_size
):
    fingerprints = generate_clustered_fingerprints(7)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([[value] for value in signed], "fingerprint long")
    node_ids = {value: i for i, value in enumerate(signed)}
    edges = [
        (node_ids[a], node_ids[b])
        for a, b in find_spanning_edges(df, count, 4, slice_size).collect()
    ]
    assert min_component_labels(len(fingerprints), edges) == brute_force_clusters(
        fingerprints, 4
    )


def test_report_matches_brute_force(spark, sample):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample, "documents")
    )
    fingerprints = [fingerprint(text) for _, text in docs]
    assignments = zip(
        docs, fingerprints, brute_force_clusters(fingerprints, 4), strict=True
    )
    expected = [
        (doc[0], f"{value:016x}", docs[label][0]) for doc, value, label in assignments
    ]
    assert_same_rows(near_duplicate_report(spark, sample).collect(), expected)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "One",
        "a\vB\fc",
        "a b c d e",
        "É\xa0x\x1cy z z z z z",
    ]
    actual = collect_column_by_id(
        with_fingerprints(documents(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


def test_keeps_one_document_per_near_duplicate_group(spark, as_if_large):
    original = generate_text(1, 3000)
    texts = [
        generate_text(2),
        f"{original} ending",
        original.upper(),
        original,
        generate_text(3),
        generate_text(2),
    ]
    assert collect_column_by_id(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [0, 1, 4]


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "fingerprint", "component_id")
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    self_labelled = [(doc_id, doc_id) for doc_id in (None, -4, -5, -5, -6, -6, -7, -8)]
    assert_same_rows(
        groups, [(doc_id, -3) for doc_id in (None, -1, -2, -3)] + self_labelled
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [
        (row.doc_id, row.fingerprint, row[CONFLICTING_COLUMNS[-1]])
        for row in deduped_df.collect()
    ]
    expected_ids = (None, -3, -4, -5, -6, -6, -7, -8)
    assert_same_rows(actual, [(doc_id, "mine", "mine") for doc_id in expected_ids])


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
