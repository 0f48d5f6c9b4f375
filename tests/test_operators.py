"""Test the generic operators against Python reference implementations on multi-partition data."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from rollbook.operators.claims import resolve_claim_conflicts
from rollbook.operators.graph import (
    Graph,
    find_terminal_nodes,
    find_chain_successors,
    connected_components,
)
from rollbook.operators.joins import (
    skew_join,
    intersect_set_pairs,
    filter_to_batch_ranges,
)
from rollbook.operators.ordered import find_running_total_peaks, with_preceding_max
from tests.compare import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("scattered")


def generate_skewed_rows(rng, count=300):
    """Return (key, order) rows, about half of which share one hot key."""
    return [
        (rng.choice("hhhhabcd"), order) for order in rng.sample(range(-500, 500), count)
    ]


def depths_from(start, edges):
    depths, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in depths:
                depths[target] = depths[node] + 1
                frontier.append(target)
    return depths


@pytest.mark.usefixtures("either_graph_size")
def test_reachable_finds_shortest_depths_through_cycles_and_long_chains(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(15), rng.randrange(15)) for _ in range(25)]
    edges += [*pairwise(range(14, 32)), (31, 20), (5, 5)]
    start_nodes = [0, 14, 99]
    graph = Graph(spark.createDataFrame(edges, "source int, target int"))
    origins_df = spark.createDataFrame(
        [(n, n) for n in start_nodes * 2], "origin int, node int"
    )
    result_df = graph.reachable(origins_df)
    expected = [
        (s, node, depth)
        for s in start_nodes
        for node, depth in depths_from(s, edges).items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.usefixtures("either_graph_size")
def test_reachable_does_not_enumerate_all_paths(spark):
    # Seven layers of 40 nodes, each fully connected to the next, give four billion paths.
    edges = [
        (a, b) for a in range(240) for b in range(a // 40 * 40 + 40, a // 40 * 40 + 80)
    ]
    graph = Graph(spark.createDataFrame(edges, "source bigint, target bigint"))
    result_df = graph.reachable(spark.range(1).toDF("node"))
    assert_same_rows(
        result_df.collect(), [(0, 0), *((node, node // 40) for node in range(40, 280))]
    )


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [*pairwise(rng.sample(range(100, 220), 120)), (7, 7)]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    undirected_edges = edges + [(b, a) for a, b in edges]
    labels = {
        node: min(depths_from(node, undirected_edges)) for node, _ in undirected_edges
    }
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        result_df.collect(), [pair for pair in labels.items() if pair[0] != pair[1]]
    )


def test_find_terminal_nodes(spark):
    edges = [*pairwise(range(38)), (37, None), (50, 30), (60, None)]
    result_df = find_terminal_nodes(spark.createDataFrame(edges, "node int, next int"))
    expected = [(node, 37, 37 - node) for node in range(38)] + [
        (50, 37, 8),
        (60, 60, 0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_resolve_claim_conflicts_matches_sequential_processing(spark):
    rng = random.Random(3)
    claims = [(order, rng.randrange(25), rng.randrange(25)) for order in range(120)]
    # Chained conflicts: each claim is rejected only if the previous one is accepted.
    claims += [(200 + n, 100 + n // 2, 100 + (n + 1) // 2) for n in range(7)]
    expected = []
    for claim in claims:
        if all(
            claim[1] != accepted[1] and claim[2] != accepted[2] for accepted in expected
        ):
            expected.append(claim)
    claims_df = spark.createDataFrame(claims, "turn int, name int, home int")
    assert_same_rows(
        resolve_claim_conflicts(claims_df, ["name", "home"], "turn").collect(), expected
    )


def test_preceding_max_propagates_across_partitions(spark):
    rng = random.Random(4)
    rows = [
        (*row, rng.choice([None] * 20 + [rng.randrange(99)]))
        for row in generate_skewed_rows(rng)
    ]
    df = spark.createDataFrame(rows, "key string, turn int, value int")

    def preceding_max(key, order):
        return max(
            (v for k, o, v in rows if k == key and o < order and v is not None),
            default=None,
        )

    result_df = with_preceding_max(df, ["key"], "turn", best=F.col("value"))
    expected = [(key, order, preceding_max(key, order)) for key, order, _ in rows]
    assert_same_rows(result_df.select("key", "turn", "best").collect(), expected)


def test_running_total_peaks_accumulate_across_partitions_and_periods(spark):
    rng = random.Random(5)
    rows = sorted((*row, rng.choice([-1, 0, 1])) for row in generate_skewed_rows(rng))
    expected = {}
    for key in "habcd":
        order_values, deltas = zip(
            *(row[1:] for row in rows if row[0] == key), strict=True
        )
        for order, running_total in zip(order_values, accumulate(deltas), strict=True):
            if running_total > expected.get((key, order // 300), (-999,))[0]:
                expected[key, order // 300] = running_total, order
    df = spark.createDataFrame(rows, "key string, turn int, change int")
    result_df = find_running_total_peaks(
        df, ["key"], "turn", F.floor(F.col("turn") / 300)
    )
    assert_same_rows(
        result_df.collect(), [(*group, *peak) for group, peak in expected.items()]
    )


def test_skew_join_with_aggregated_table_splits_hot_key(spark, with_settings):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key").agg(
        F.max(F.expr("id + count"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_filter_to_batch_ranges(spark):
    ids_df = spark.range(200)
    assert (
        filter_to_batch_ranges(ids_df, ids_df.filter("id IN (9, 100)"), "id").count()
        == 92
    )
    assert filter_to_batch_ranges(ids_df, ids_df.filter("false"), "id").count() == 0


def test_late_arriving_value_does_not_widen_batch_range(spark):
    ids_df = spark.range(0x600, 0x700).selectExpr(
        "lower(hex(id)) || '00000.1' AS session_id"
    )
    batch_df = ids_df.filter("left(session_id, 3) IN ('601', '6fe', '6ff')")
    assert filter_to_batch_ranges(ids_df, batch_df, "session_id").count() == 3


def test_find_chain_successors(spark):
    edges_df = spark.createDataFrame(
        [*pairwise(range(21)), (50, 18)], "node int, next int"
    )
    result_df = find_chain_successors(
        spark.createDataFrame([[0], [50], [99]], "node int"), edges_df
    )
    expected = [(0, node) for node in range(1, 21)] + [(50, 18), (50, 19), (50, 20)]
    assert_same_rows(result_df.collect(), expected)


def test_intersect_set_pairs_is_symmetric(spark):
    memberships = [
        (name, n) for name, count in {"few": 2, "many": 9}.items() for n in range(count)
    ]
    members_df = spark.createDataFrame(
        [*memberships, ("other", 99)], "name string, member int"
    )
    pairs = [("few", "many"), ("many", "few"), ("many", "other"), ("few", "absent")]
    join_sides = members_df.toDF("a", "member"), members_df.toDF("b", "member")
    result_df = intersect_set_pairs(
        spark.createDataFrame(pairs, "a string, b string"), *join_sides, "member"
    )
    assert_same_rows(
        result_df.collect(),
        [(*pair, member) for pair in pairs[:2] for member in (0, 1)],
    )
