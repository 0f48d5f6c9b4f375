"""Test pseudo-likelihoods against exact unigram sums and held-out text from a synthetic grammar."""

import random
from collections import Counter
from math import exp, log

import numpy as np
import pytest

from rollbook.llm.likelihood import (
    compute_corpus_likelihoods,
    fit_masked_model,
    compute_pseudo_likelihoods,
)
from rollbook.llm.queries import document_likelihoods, read_table
from rollbook.llm.window_network import RADIUS, WindowNetwork
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    words,
)


def generate_word_pairs(seed, count):
    """Generate ``count`` random word pairs of the form ``leftN rightN``."""
    numbers = random.Random(seed).choices(range(6), k=count)
    return " ".join(f"left{number} right{number}" for number in numbers)


def test_masked_token_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 99, 256).astype(float)
    network = WindowNetwork(
        counts, rng.normal(0, 0.3, len(WindowNetwork(counts).weights))
    )
    probs = [
        exp(network.log_probabilities(np.array([5, 9, t, 7, 256]))[2])
        for t in range(256)
    ]
    assert sum(probs) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 2048, 2049])
def test_token_score_depends_only_on_window_across_block_boundaries(length):
    rng = np.random.default_rng(2)
    counts = np.arange(1.0, 257)
    network = WindowNetwork(
        counts, rng.normal(0, 0.3, len(WindowNetwork(counts).weights))
    )
    tokens = rng.integers(0, 257, length)
    padded = np.pad(tokens, RADIUS, constant_values=network.padding)
    windows = (padded[i : i + 2 * RADIUS + 1] for i in range(length))
    expected = [network.log_probabilities(window)[RADIUS] for window in windows]
    assert network.log_probabilities(tokens).tolist() == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("side", [-1, 1])
def test_network_learns_from_left_or_right_context(side):
    rng = np.random.default_rng(1)
    network = WindowNetwork(np.ones(256))

    def generate_sequences(count):
        tokens = np.full((count, 2 * RADIUS + 3), 256)
        tokens[:, RADIUS + 1] = rng.integers(0, 8, count)
        tokens[:, RADIUS + 1 + side] = tokens[:, RADIUS + 1] + 100
        return tokens

    network.learn(generate_sequences(60_000).ravel())
    held_out = generate_sequences(100)
    log_probs = network.log_probabilities(held_out.ravel()).reshape(held_out.shape)
    assert log_probs[:, RADIUS + 1].mean() > log(0.9)


def test_word_order_affects_held_out_perplexity(spark):
    model = fit_masked_model(
        documents(spark, [generate_word_pairs(n, 500) for n in range(600)]).coalesce(2)
    )
    fluent = generate_word_pairs("new", 200)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 400))
    texts = [fluent, shuffled, "never seen before"]
    fluent_ppl, shuffled_ppl, oov_ppl = collect_column_by_id(
        compute_pseudo_likelihoods(documents(spark, texts), model), "perplexity"
    )
    assert fluent_ppl < 1.5 and shuffled_ppl > 12 and oov_ppl > 1000


def test_untrained_scores_match_exact_unigram_counts_including_rare_words(
    spark, as_if_large
):
    texts = [words(n, 3000) for n in range(30)]
    counts = Counter(word for text in texts for word in text)
    docs_df = documents(spark, map(" ".join, texts))
    model = fit_masked_model(docs_df, epochs=0, token_digits=1, listed_words=20)
    expected = [
        sum(log(counts[word] / counts.total()) for word in text) for text in texts
    ]
    assert model.word_counts.count() == len(counts)
    assert collect_column_by_id(
        compute_pseudo_likelihoods(docs_df, model), "log_likelihood"
    ) == pytest.approx(expected, 1e-5)


def test_trained_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    docs_df = read_table(spark, sample, "documents")
    train_df = docs_df.filter("doc_id % 5 > 0")
    test_df = docs_df.filter("doc_id % 5 = 0")
    baseline_score, trained_score = (
        sum(
            collect_column_by_id(
                compute_pseudo_likelihoods(test_df, fit_masked_model(train_df, epochs)),
                "log_likelihood",
            )
        )
        for epochs in (0, 1)
    )
    assert trained_score > 0.99 * baseline_score


def test_query_scores_every_document(spark, sample):
    rows = document_likelihoods(spark, sample).collect()
    assert len(rows) == read_table(spark, sample, "documents").count()
    assert all(
        r.perplexity == pytest.approx(exp(-r.log_likelihood / r.n_words)) for r in rows
    )


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "n_words", "perplexity")
    model = fit_masked_model(docs_df, token_digits=1, listed_words=16)
    rows = compute_pseudo_likelihoods(docs_df, model).collect()
    assert_same_rows(
        [[row.doc_id] for row in rows], [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert {row[1:] for row in rows if row.doc_id in (-1, -2, -3)} == {(0, 0.0, None)}
    assert [row.n_words for row in rows if row.doc_id == -8] == [150_000]
    [single_row] = compute_pseudo_likelihoods(
        docs_df.filter("doc_id = -5").limit(1), model
    ).collect()
    assert [row[2] for row in rows if row.doc_id == -5] == pytest.approx(
        [single_row[2]] * 2
    )


def test_corpus_likelihoods_match_rescoring_training_documents(spark):
    docs_df = make_edge_case_documents(spark, "tokens", "document")
    model = fit_masked_model(docs_df, token_digits=2, listed_words=256)
    assert_same_rows(
        compute_corpus_likelihoods(model).collect(),
        compute_pseudo_likelihoods(docs_df, model).collect(),
    )


def test_empty_input(spark):
    model = fit_masked_model(documents(spark, []))
    assert compute_pseudo_likelihoods(documents(spark, []), model).collect() == []
    scored_df = compute_pseudo_likelihoods(documents(spark, ["word"]), model)
    assert collect_column_by_id(scored_df, "perplexity") == pytest.approx([4096], 1e-4)
