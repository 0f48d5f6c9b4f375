"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import numpy as np
import pytest

from rollbook.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    estimate_labellers,
    fit_quality,
    with_quality,
)
from rollbook.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_text,
    words,
)


def generate_corrupted_texts(seed):
    """Generate three synthetic low-quality texts: all caps, symbol-heavy and repetitive."""
    tokens = words(seed, 100)
    return ["!! ".join(tokens).upper(), "### ".join(tokens), f"{tokens[0]} " * 100]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 60 + n) for n in range(150)] + [
        t for n in range(12) for t in generate_corrupted_texts(n)
    ]
    return fit_quality(documents(spark, texts))


def test_em_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    is_good = rng.random(30_000) < 0.7
    predicted_good = (rng.random((5, len(is_good))) < accuracies[:, None]) == is_good
    votes = np.where(
        rng.random(predicted_good.shape) < 0.2,
        ABSTAIN,
        np.where(predicted_good, GOOD, BAD),
    )
    label_model = estimate_labellers(
        LABELLERS[:5], *np.unique(votes, axis=1, return_counts=True)
    )
    assert list(label_model.accuracies().values()) == pytest.approx(
        accuracies, abs=0.02
    )
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    majority_accuracy = np.mean((votes.mean(axis=0) >= ABSTAIN) == is_good)
    assert (
        np.mean((label_model.posteriors(votes) > 0.5) == is_good)
        > majority_accuracy + 0.03
    )


def test_predictions_agree_with_sample_labels(spark, sample):
    labelled_df = document_quality(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(keep)")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.05


def test_scores_unseen_documents_using_full_text(spark, model):
    texts = [
        generate_text("new"),
        *generate_corrupted_texts("new"),
        generate_text(1, 300) + generate_corrupted_texts(1)[1] * 100,
    ]
    scores = collect_column_by_id(
        with_quality(documents(spark, texts), model), "quality"
    )
    assert scores[0] > 0.9 and max(scores[1:]) < 0.2


def test_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark, "quality")
    for fitted_model in (model, fit_quality(docs_df)):
        rows = collect_and_check_passthrough(with_quality(docs_df, fitted_model))
        assert rows[-1].quality == rows[-2].quality == rows[-3].quality == 0
        assert rows[-8].quality > 0.5 and all(
            0 <= row.quality <= 1 for row in rows.values()
        )


def test_empty_input(spark, model):
    empty_model = fit_quality(documents(spark, []))
    assert collect_column_by_id(
        with_quality(documents(spark, ["word"]), empty_model), "quality"
    ) == [0.5]
    assert with_quality(documents(spark, []), model).collect() == []
