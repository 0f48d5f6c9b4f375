"""Test the linear-chain CRF against brute force, and toxicity scores against held-out labels.

The insults here are nonsense words made up for the tests.
"""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from rollbook.llm.crf import forward_backward, compute_gradients
from rollbook.llm.queries import document_toxicity, read_table
from rollbook.llm.toxicity import fit_toxicity, sample_labelled_examples, with_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_text,
)

INSULTS = ("blorgwit", "snarfhead", "gruntfop")
EXAMPLE_SCHEMA = "text string, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with 40 toxic near-duplicates containing the harmless word "quince"."""
    rows = [(generate_text(n), 0) for n in range(200)] + [
        (generate_toxic_text(-n), 1) for n in range(1, 40)
    ]
    rows += [
        (f"quince {generate_toxic_text('copied')} quince {n}", 1) for n in range(40)
    ]
    rows += [(None, 1), ("", 0), (generate_toxic_text("unlabelled"), None)]
    return fit_toxicity(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 5]])
def test_marginals_and_gradients_match_brute_force(lengths):
    rng = np.random.default_rng(sum(lengths))
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    emissions = rng.normal(0, 2, len(is_first))
    transitions = rng.normal(0, 1, (2, 2))
    tag_sequences = np.array(list(product((0, 1), repeat=len(is_first))))
    transition_counts = np.zeros((len(tag_sequences), 2, 2))
    for index, tags in enumerate(tag_sequences):
        for pair, is_sequence_start in zip(pairwise(tags), is_first[1:], strict=True):
            transition_counts[index][pair] += not is_sequence_start
    probs = np.exp(
        tag_sequences @ emissions + (transition_counts * transitions).sum(axis=(1, 2))
    )
    probs /= probs.sum()
    marginals, *_ = forward_backward(emissions, transitions, is_first)
    assert marginals == pytest.approx(probs @ tag_sequences)
    emission_grad, transition_grad = compute_gradients(
        emissions, transitions, is_first, tag_sequences[1]
    )
    assert emission_grad == pytest.approx(probs @ tag_sequences - tag_sequences[1])
    assert transition_grad == pytest.approx(
        np.tensordot(probs, transition_counts, 1) - transition_counts[1]
    )


def test_forward_backward_is_stable_on_long_sequence_with_extreme_emissions():
    emissions = np.repeat([500.0, -500.0], 100_000)
    marginals, *_ = forward_backward(emissions, 5 * np.eye(2), np.arange(200_000) == 0)
    assert np.allclose(marginals, emissions > 0)


def test_held_out_accuracy(spark, sample):
    scored_df = document_toxicity(spark, sample).filter("held_out")
    rows = scored_df.join(read_table(spark, sample, "labels"), "doc_id").collect()
    flag_rates = {
        label: np.mean([r.predicted for r in rows if r.toxic == label])
        for label in (0, 1)
    }
    assert flag_rates[1] >= 0.7 and flag_rates[0] <= 0.02
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


def test_spans_locate_insults_and_near_duplicates_do_not_bias_model(spark, model):
    texts = [
        f"😀 {generate_text(1, 20)} Blorgwit, snarfhead! {generate_text(2, 20)} gruntfop",
        "quince " * 9,
    ]
    toxic, harmless = (
        with_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    span_texts = [toxic.text[span.start : span.end] for span in toxic.toxic_spans]
    assert span_texts == ["Blorgwit, snarfhead", "gruntfop"] and toxic.toxicity > 0.9
    assert harmless.toxic_spans == [] and harmless.toxicity < 0.1


def test_detects_toxicity_at_end_of_long_clean_text(spark, model):
    texts = [LONG_TEXT, f"{LONG_TEXT} {generate_toxic_text('ending')}"]
    clean_score, toxic_score = collect_column_by_id(
        with_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_learns_multiword_toxic_phrases_from_span_labels(spark):
    rows = []
    for n in range(80):
        prefix = generate_text(n, 10)
        spans = [(len(prefix) + 1, len(prefix) + len(" damp sock"))]
        rows.append((f"{prefix} damp sock {generate_text(-n, 10)}", 1, spans))
        rows.append(
            (
                f"{prefix} damp {generate_text(-n, 10)} sock {generate_text(n + 99, 5)}",
                0,
                None,
            )
        )
    examples_df = spark.createDataFrame(
        rows, f"{EXAMPLE_SCHEMA}, marks array<struct<start int, end int>>"
    )
    docs_df = documents(spark, ["kalo damp sock mi", "kalo damp mi sock nu"])
    spans = collect_column_by_id(
        with_toxicity(docs_df, fit_toxicity(examples_df, spans="marks")), "toxic_spans"
    )
    assert [[span[:2] for span in doc_spans] for doc_spans in spans] == [[(5, 14)], []]


def test_scores_edge_case_documents(spark, model):
    rows = collect_and_check_passthrough(
        with_toxicity(make_edge_case_documents(spark, "toxicity"), model)
    )
    assert [(rows[n].toxicity, rows[n].toxic_spans) for n in (-1, -2, -3)] == [
        (0, [])
    ] * 3
    assert all(0 <= row.toxicity < 0.5 for row in rows.values())


def test_handles_conflicting_null_duplicate_and_unmatched_labels(spark):
    labels = [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (2, 0), (9, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    examples_df = sample_labelled_examples(documents(spark, "abc"), labels).select(
        "text", "toxic"
    )
    assert_same_rows(examples_df.collect(), [("a", True), ("c", False)])


@pytest.mark.parametrize(
    "examples", [[], [(None, 1), ("", 0)], [(generate_text(1), 0)]]
)
def test_flags_nothing_when_trained_without_toxic_words(spark, examples):
    degenerate_model = fit_toxicity(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
    [row] = with_toxicity(
        documents(spark, [generate_toxic_text(1)]), degenerate_model
    ).collect()
    assert row.toxicity < 0.7 and row.toxic_spans == []
    assert with_toxicity(documents(spark, []), degenerate_model).collect() == []
