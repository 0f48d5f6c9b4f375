"""Test source mixing against iterative budget allocation and sort-based Pareto sampling."""

import random
from collections import defaultdict
from math import inf, log1p

import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from rollbook.llm.queries import source_mix
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_edge_case_documents, collect_and_check_passthrough

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def allocate_budget(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {source: weights[source] for source in sizes.keys() - targets.keys()}
        scale = (budget - sum(targets.values())) / sum(uncapped.values())
        capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= capped


def pareto_sample(docs, remainder):
    weighted_size = sum(log1p(doc.size) * doc.size for doc in docs)

    def odds_ratio(doc):
        inclusion_prob = min(1, remainder * log1p(doc.size) / weighted_size)
        return (
            doc.luck / (1 - doc.luck) * (1 - inclusion_prob) / inclusion_prob
            if inclusion_prob
            else inf
        )

    for doc in sorted(docs, key=odds_ratio):
        if doc.size / 2 >= remainder:
            return
        remainder -= doc.size
        yield doc.doc_id


def test_query_takes_full_copies_then_pareto_samples_remainder(
    spark, sample, either_size
):
    mixed_df = source_mix(spark, sample)
    docs_by_source = defaultdict(list)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    for row in mixed_df.withColumn("luck", uniform_draw).collect():
        docs_by_source[row.source].append(row)
    sizes = {
        source: sum(doc.size for doc in docs) for source, docs in docs_by_source.items()
    }
    targets = allocate_budget(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    )
    for source, docs in docs_by_source.items():
        full_copies, remainder = divmod(targets[source], sizes[source])
        sampled_ids = set(pareto_sample(docs, remainder))
        for doc in docs:
            assert (doc.source_size, doc.target) == pytest.approx(
                (sizes[source], targets[source])
            )
            assert (
                doc.taken
                == doc.size * (full_copies + (doc.doc_id in sampled_ids))
                <= 2 * doc.size
            )
        assert (
            abs(sum(d.taken for d in docs) - targets[source])
            <= max(d.size for d in docs) / 2
        )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_sampling_is_proportional_to_priority_with_fixed_sample_size(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'web' AS source", "1 AS size"
    )
    weights_df = spark.createDataFrame([("web", 1.0)], WEIGHTS)
    priority = F.col("doc_id") % 4
    mixed_df = mix_sources(docs_df, weights_df, volume=0.375, priority=priority, seed=3)
    counts = [n for _, n in sorted(mixed_df.groupBy(priority).sum("copies").collect())]
    assert sum(counts) == 15_000 and counts == pytest.approx(
        [0, 2500, 5000, 7500], rel=0.05
    )


def test_weights_cycle_by_code_point_with_null_last(spark, as_if_large):
    ordered = ["", "B", "a", "a10", "a2", "￮", "😀", None]
    shuffled = random.Random(0).sample(ordered * 2, 16)
    weights_df = assign_cyclic_weights(
        spark.createDataFrame(zip(shuffled), "source string"), (5, 2, 1)
    )
    assert_same_rows(weights_df.collect(), zip(ordered, [5, 2, 1] * 3, strict=False))


def test_unweighted_or_empty_sources_with_budget_exceeding_all_caps(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 10),
        (3, "c", 10),
        (4, "d", None),
        (5, None, 4),
        (6, "e", 1),
    ]
    weights = [
        ("a", 1.0),
        ("a", 0.0),
        ("b", -1.0),
        ("d", 9.0),
        (None, 1.0),
        ("e", None),
    ]
    mixed_df = mix_sources(
        spark.createDataFrame(rows, SIZED), spark.createDataFrame(weights, WEIGHTS)
    )
    assert_same_rows(
        mixed_df.select("doc_id", "target", "taken").collect(),
        [(1, 20, 20), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 8, 8), (6, 0, 0)],
    )
    copies = explode_copies(mixed_df).select("doc_id", "copy").collect()
    assert_same_rows(copies, [(1, 1), (1, 2), (5, 1), (5, 2)])


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "target", "copies").withColumn(
        "size", word_count()
    )
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,)))
    rows = collect_and_check_passthrough(mixed_df)
    assert [rows[doc_id].size for doc_id in (-1, -2, -3, -4, -7, -8)] == [
        0,
        0,
        0,
        2,
        7,
        150_000,
    ]
    assert (rows[-1].source_size, rows[-1].taken, rows[-5].copies) == (0, 0, 2)
    assert rows[-5].source_size == 2 + 7 + 4 * 120


def test_empty_input(spark):
    docs_df = spark.createDataFrame([], SIZED)
    assert (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect() == []
    )
