"""Test pigeonhole matching against the full edit distance matrix. Benchmark items are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.decontamination import (
    find_best_substring_match,
    with_benchmark_matches,
    expand_with_long_lines,
)
from rollbook.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_text,
)
from tests.tables import read_rows


def make_items_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def last_row_of_edit_matrix(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_edit_matrix(pattern, text):
    row = last_row_of_edit_matrix(pattern, text)
    assert find_best_substring_match(pattern, text) == (min(row), row.index(min(row)))


@pytest.mark.parametrize("block_chars", [2**22, 150])
def test_matches_exactly_the_pairs_within_max_edit_distance(spark, block_chars):
    rng = random.Random(4)
    items = [rng.choices("abcd", k=rng.randint(2, 18)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 80)) for _ in range(150)]
    result_df = with_benchmark_matches(
        documents(spark, map(" ".join, texts)),
        make_items_df(spark, enumerate(map(" ".join, items))),
        error_rate=0.25,
        block_chars=block_chars,
    )
    for text, matches in zip(
        texts, collect_column_by_id(result_df, "matches"), strict=True
    ):
        distances = [min(last_row_of_edit_matrix(item, text)) for item in items]
        expected = [(i, d) for i, d in enumerate(distances) if d <= len(items[i]) // 4]
        assert [(match.item_id, match.distance) for match in matches] == expected


def test_matches_reworded_item_and_reports_offsets(spark):
    item = "Which river flows through the old town of Quillmark in spring"
    passage = "WHICH river\n runs through the (very old) town of Quillmark in spring"
    texts = [
        f"Éé 😀 so: {passage}? Yes.",
        "Which river flows through the new town hall, I wonder",
    ]
    result_df = with_benchmark_matches(
        documents(spark, texts), make_items_df(spark, [(7, item)])
    )
    [match], other_matches = collect_column_by_id(result_df, "matches")
    assert (match.item_id, match.distance, other_matches) == (7, 2, [])
    assert texts[0][match.start : match.end] == passage


def test_long_line_expansion_detects_partial_items(spark):
    item = f"{generate_text(1, 20)}\n{generate_text(2, 20)}\nSo?"
    items_df = expand_with_long_lines(make_items_df(spark, [(1, item), (2, None)]))
    result_df = with_benchmark_matches(
        documents(spark, [generate_text(2, 20), "So?"]), items_df
    )
    assert collect_column_by_id(result_df, "contaminated") == [True, False]


def test_flags_only_contaminated_sample_documents(spark, sample):
    items = [row["text"].lower() for row in read_rows(sample, "benchmark")]
    docs = sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"])
    expected = [any(item in row["text"].lower() for item in items) for row in docs]
    assert (
        any(expected)
        and collect_column_by_id(benchmark_contamination(spark, sample), "contaminated")
        == expected
    )


@pytest.mark.parametrize("block_chars", [2**22, 1500])
def test_edge_case_rows(spark, block_chars):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, None),
        (2, "?!"),
        (None, generate_text("one text")),
        *[(3, generate_text("repeated"))] * 2,
    ]
    items = make_items_df(spark, [*items, (4, suffix), (4, generate_text("nameless"))])
    docs_df = make_edge_case_documents(spark, "matches", "contaminated")
    result_df = with_benchmark_matches(docs_df, items, block_chars=block_chars)
    assert (
        collect_and_check_passthrough(result_df)[-8].matches[0].end
        == len(LONG_TEXT) - 1
    )
    flagged_df = (
        result_df.filter("contaminated")
        .select("doc_id", "matches.item_id")
        .orderBy("doc_id")
    )
    assert flagged_df.collect() == [(None, [4]), (-8, [4]), (-5, [3]), (-5, [3])]


def test_returns_first_match_in_repetitive_text(spark):
    result_df = with_benchmark_matches(
        documents(spark, ["la " * 50_000]), make_items_df(spark, [(1, "la " * 20)])
    )
    assert collect_column_by_id(result_df, "matches") == [[(1, 0, 0, 59)]]


def test_empty_items_or_documents(spark):
    unmatched_df = with_benchmark_matches(
        documents(spark, ["a"]), make_items_df(spark, [])
    )
    assert collect_column_by_id(unmatched_df, "contaminated") == [False]
    assert (
        with_benchmark_matches(
            documents(spark, []), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
