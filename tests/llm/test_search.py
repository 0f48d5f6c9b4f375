"""Test MaxScore top-k search against brute-force scoring."""

import random

import pytest
from pyspark.errors import PythonException

from rollbook import plain_sql
from rollbook.llm.queries import nearest_embeddings
from rollbook.llm.search import quantize_embeddings, top_k
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, vectors):
    rows = [(vec_id, list(vector), list(vector.values())) for vec_id, vector in vectors]
    return spark.createDataFrame(
        rows, "vec_id long, terms array<long>, weights array<long>"
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_query_matches_reference_sql(spark, sample):
    statement = plain_sql.statement("nearest_embeddings")
    assert_matches_sql(nearest_embeddings(spark, sample), sample, statement)


@pytest.mark.parametrize(
    ("terms", "held", "least", "most", "shard_postings"),
    [(24, 24, -300, 300, 40_000), (500, 6, 1, 9, 10**6), (5, 3, -1, 1, 5000)],
    ids=["dense", "sparse", "full of ties"],
)
def test_pruned_search_matches_brute_force(
    spark, as_if_large, terms, held, least, most, shard_postings
):
    rng = random.Random(terms)
    vectors = [
        (
            vec_id,
            {term: rng.randint(least, most) for term in rng.sample(range(terms), held)},
        )
        for vec_id in rng.sample(range(-5000, 5000), 3000)
    ]
    queries = [*vectors[:40], (9001, {}), (9002, dict.fromkeys(range(terms), -1))]
    result_df = top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, vectors),
        7,
        shard_postings=shard_postings,
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, vectors, 7))


@pytest.mark.parametrize("block_queries", [1, 4])
def test_each_query_block_searches_each_shard_once(spark, block_queries):
    rng = random.Random(block_queries)
    vectors = [
        (vec_id, {term: rng.randint(-9, 9) for term in range(4)})
        for vec_id in range(120)
    ]
    queries = vectors[:10]
    sizes = {"shard_postings": 200, "block_queries": block_queries}
    result_df = top_k(
        make_vectors_df(spark, queries), make_vectors_df(spark, vectors), 5, **sizes
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, vectors, 5))


def test_edge_case_rows(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [1.0, -0.0001]),
        *[(1, [0.5, 1.0])] * 2,
        (2, []),
        (3, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_embeddings, 10)],
        "vec_id long, embedding array<float>",
    )
    vectors_df = with_conflicting_columns(
        quantize_embeddings(with_conflicting_columns(embeddings_df, "terms")),
        "score",
        "rank",
        "asks",
    )
    assert_same_rows(
        top_k(vectors_df.filter("vec_id IN (0, 1, 10)"), vectors_df).collect(),
        [
            *[
                (0, 1, 1, 523_264),
                (0, 2, 1, 523_264),
                (0, 3, 2, 0),
                (0, 4, 3, -1_048_576),
            ],
            *[(1, 1, 0, 523_264), (1, 2, 2, 0), (1, 3, 3, -524_288)],
        ],
    )


def test_allows_self_matches_when_skip_own_id_is_false(spark):
    vectors_df = make_vectors_df(spark, [(1, {7: 3}), (2, {7: 1})])
    result_df = top_k(vectors_df, vectors_df, k=1, skip_own_id=False)
    assert_same_rows(result_df.collect(), [(1, 1, 1, 9), (2, 1, 1, 3)])


def test_empty_queries_or_candidates(spark):
    vectors_df = make_vectors_df(spark, [(1, {0: 1})])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, {0: 2**40}), (2, {0: 2**40})])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(vectors_df, vectors_df).collect()
