"""Tests for the array representation of text and the DataFrame helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.frames import (
    BATCH_BYTES_SETTING,
    bounded_sample,
    broadcast_if_small,
    small_batches,
    map_text_batches,
)
from rollbook.llm.text import TextBatch, WordBatch, chunk_texts
from tests.compare import get_physical_plan
from tests.llm.corpus import documents


def test_tokenizes_runs_of_letters_marks_and_digits_or_single_ideographs():
    texts = ["It's 2 o'clock", None, "", "नमस्ते, 漢字x"]
    words = WordBatch(TextBatch(texts))
    indices = np.arange(len(words.hashes))
    spans = zip(words.owners, *words.offsets(indices, indices), strict=True)
    assert [
        texts[n][start:end] for n, start, end in spans
    ] == "It s 2 o clock नमस्ते 漢 字 x".split()
    assert words.counts.tolist() == [5, 0, 0, 4]


def test_prefix_and_suffix_hashes_match_word_hashes_ignoring_case():
    words = WordBatch(TextBatch(["Émile émi ILE"]))
    assert words.prefixes(3)[0] == words.hashes[1] != words.hashes[0]
    assert words.suffixes(3)[0] == words.hashes[2]


@settings(deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=5))
def test_word_features_are_independent_of_other_texts_in_batch(texts):
    combined_batch = WordBatch(TextBatch(texts))
    single_batches = [WordBatch(TextBatch([text])) for text in texts]
    for get_feature in (WordBatch.before, WordBatch.after, lambda words: words.hashes):
        assert get_feature(combined_batch).tolist() == [
            h for words in single_batches for h in get_feature(words).tolist()
        ]


def test_chunk_texts_preserves_content_and_order():
    texts = ["a" * 300_000, None, *["bc"] * 20_000, "d" * 100_000]
    chunks = list(chunk_texts(pa.array(texts)))
    assert len(chunks) > 2 and all(chunks)
    assert [text for chunk in chunks for text in chunk] == texts


def test_filter_on_udf_output_does_not_reevaluate_udf(spark):
    lengths_df = map_text_batches(
        documents(spark, ["a", "bcd", None]),
        lambda chunk: {"n": list(map(len, chunk))},
        "n long",
    )
    filtered_df = lengths_df.filter("n > 1")
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert filtered_df.collect() == [(1, "bcd", 3)]


def test_small_batches_resets_on_exit_and_respects_session_config(spark, with_settings):
    texts_df = spark.range(0, 100, 1, 1).selectExpr("repeat('x', 1000) AS text")

    def count_batches():
        return texts_df.mapInArrow(
            lambda batches: (b.slice(0, 1) for b in batches), "text string"
        ).count()

    with small_batches(spark, batch_bytes=10_000):
        assert count_batches() >= 9
    assert count_batches() == 1
    with_settings({BATCH_BYTES_SETTING: "1000000"})
    with small_batches(spark, batch_bytes=10_000):
        assert count_batches() == 1
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1000000"


def test_broadcasts_table_only_if_measured_size_is_small(spark, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for row_bytes, is_broadcast in ((8, True), (2**25, False)):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(3), row_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_sample_is_bounded_per_label_deduplicated_and_deterministic(spark):
    rows = [("big", f"text {n}") for n in range(2000)] + [("copies", "same")] * 30
    rows += [("long", f"{n:0300}") for n in range(9)] + [(None, "no label")]
    examples_df = spark.createDataFrame(rows, "label string, text string")
    sample = sorted(bounded_sample(examples_df, 50, 1000).collect())
    assert [row.label for row in sample] == ["big"] * 50 + ["copies"] + ["long"] * 3
    assert (
        sorted(bounded_sample(examples_df.repartition(3), 50, 1000).collect()) == sample
    )
