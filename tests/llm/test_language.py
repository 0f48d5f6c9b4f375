"""Test language identification accuracy on held-out data. The toy languages are synthetic."""

import pytest

from rollbook.llm.language import fit_languages, with_language
from rollbook.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_text,
)

NORDIC_SYLLABLES = ("skj", "ør", "hv", "et", "bj", "ån", "dt", "yg")
CYRILLIC_SYLLABLES = ("да", "не", "ко", "ви", "ру", "ст", "ом")
GREEK_SYLLABLES = ("κα", "λο", "μη", "το", "ψε", "ου")
EXAMPLE_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where "north" uses two scripts and a few "south" texts are mislabelled "north"."""
    rows = [(generate_text(n, 10 + 3 * n), "south") for n in range(60)]
    for script in (NORDIC_SYLLABLES, CYRILLIC_SYLLABLES):
        rows += [
            (generate_text(n, 10 + 5 * n, syllables=script), "north") for n in range(40)
        ]
    rows += [(generate_text(-n, 400), "north") for n in range(1, 7)]
    rows += [
        (None, "void"),
        ("123", "digits"),
        (generate_text(0, syllables=GREEK_SYLLABLES), None),
    ]
    return fit_languages(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


def test_held_out_accuracy(spark, sample):
    labels_df = read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sample).join(labels_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_fits_multiple_centroids_and_rejects_unknown_languages(spark, model):
    texts = [
        generate_text("new"),
        generate_text("brief", 6),
        generate_text("long", 5000),
    ]
    texts += [
        generate_text("new", syllables=script)
        for script in (NORDIC_SYLLABLES, CYRILLIC_SYLLABLES, GREEK_SYLLABLES)
    ]
    predictions_df = with_language(documents(spark, texts), model)
    assert (
        set(model.languages) == {"north", "south"}
        and model.languages.count("north") > 1
    )
    assert collect_column_by_id(predictions_df, "language") == ["south"] * 3 + [
        "north"
    ] * 2 + ["und"]


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{generate_text(1, 30)} {generate_text(2, 50_000, syllables=NORDIC_SYLLABLES)}"
    )
    assert collect_column_by_id(
        with_language(documents(spark, [text]), model), "nearest_language"
    ) == ["north"]


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "language", "similarity")
    rows = collect_and_check_passthrough(with_language(docs_df, fit_languages(docs_df)))
    for row in (rows[-1], rows[-2], rows[-3], rows[-4]):
        assert (row.nearest_language, row.similarity, row.rejected) == (
            "und",
            0.0,
            True,
        )
    assert rows[-8].language == rows[-7].nearest_language == "xx"


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_languages(
        spark.createDataFrame([("same", "b"), ("same", "a")], EXAMPLE_SCHEMA)
    )
    assert collect_column_by_id(
        with_language(documents(spark, ["same"]), tied_model), "language"
    ) == ["a"]


def test_empty_training_set_or_documents(spark, model):
    empty_model = fit_languages(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert collect_column_by_id(
        with_language(documents(spark, ["word"]), empty_model), "language"
    ) == ["und"]
    assert with_language(documents(spark, []), model).collect() == []
