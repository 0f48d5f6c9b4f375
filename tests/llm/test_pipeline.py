"""Test the pipeline on a small corpus with one case per stage. Texts and insults are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
)

FOOTER = generate_text("footer", 60)
QUESTION = generate_text("question", 40)
ESSAY = generate_text("essay", 3000)
CLEAN = range(100)
TOXIC = range(100, 130)
WITH_FOOTER = range(130, 142)
ONLY_FOOTER, ORIGINAL, COPY, NEAR_COPY, LEAK = range(142, 147)
RESULT_COLUMNS = (
    "toxicity",
    "n_dropped",
    "fingerprint",
    "matches",
    "contaminated",
    "size",
    "copies",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [generate_text(n) for n in CLEAN]
    texts += [
        f"{generate_text(n, 40)} blorgwit {generate_text(-n, 20)} snarfhead blorgwit"
        for n in TOXIC
    ]
    texts += [f"{generate_text(n)}\n{FOOTER}" for n in WITH_FOOTER]
    texts += [
        FOOTER,
        ESSAY,
        ESSAY,
        f"{ESSAY} Thanks.",
        f"{generate_text('a')} {QUESTION} {generate_text('b')}",
    ]
    rows = [(n, text, "xx", f"source {n % 3}") for n, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("long")),
        "labels": docs_df.selectExpr(
            "doc_id", "int(contains(text, 'blorgwit')) AS toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def run_stages(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes + [("copy", "int")] * (name == "mixing")
        yield docs_df.collect()


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered, mixed = run_stages(spark, docs_df, folder)
    remaining_ids = set(range(LEAK + 1))
    for rows, dropped_ids in zip(
        filtered, (TOXIC, [ONLY_FOOTER], [COPY, NEAR_COPY], [LEAK]), strict=True
    ):
        remaining_ids -= set(dropped_ids)
        assert sorted(row.doc_id for row in rows) == sorted(remaining_ids)
    assert [row.doc_id for row in filtered[-1] if FOOTER in row.text] == [
        WITH_FOOTER[0]
    ]
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (filtered[-1], mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.07)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(mixed)


def test_preserves_input_columns_for_edge_case_rows(spark, folder):
    results = list(
        run_stages(spark, make_edge_case_documents(spark, *RESULT_COLUMNS), folder)
    )
    assert [len(rows) for rows in results[:4]] == [12, 12, 8, 8]
    passthrough_values = {
        row[name]
        for rows in results
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *RESULT_COLUMNS)
    }
    assert passthrough_values == {"mine"}


def test_empty_input(spark, folder):
    assert (
        list(run_stages(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), folder))
        == [[]] * 5
    )
