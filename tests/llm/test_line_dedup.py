"""Test line deduplication against known cases and SQL, and Bloom filters against exact counts."""

import pytest
from pyspark.sql import functions as F

from rollbook import plain_sql
from rollbook.llm.bloom import find_duplicate_candidates
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.llm.queries import repeated_line_report
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
)


def test_report_matches_reference_sql(spark, sample, either_size):
    statement = plain_sql.statement("repeated_line_report")
    assert_matches_sql(repeated_line_report(spark, sample), sample, statement)


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 101_000, numPartitions=7).select(
        (F.col("id") % 100_000).alias("key")
    )
    candidates = [
        row.key for row in find_duplicate_candidates(keys_df, "key", 101_000).collect()
    ]
    assert sum(key < 1000 for key in candidates) == 2000
    assert len(candidates) - 2000 < 0.03 * 99_000


def test_saturated_bloom_filters_only_add_false_positives(spark):
    keys_df = spark.range(1000).toDF("key")
    assert (
        find_duplicate_candidates(keys_df, "key", 1000, keys_per_word=10_000).count()
        == 1000
    )


def test_keys_normalize_only_ascii_and_use_document_frequency(spark):
    texts = ["Menu\nown\nown\n\nÉ", " \tMENU\r\n\né\n\xa0x", "x\nmenu"]
    deduped_df = drop_duplicate_lines(documents(spark, texts), min_documents=2).orderBy(
        "doc_id"
    )
    assert deduped_df.drop("doc_id").collect() == [
        ("own\nown\n\nÉ", 5, 1),
        ("\né\n\xa0x", 4, 1),
        ("x", 2, 1),
    ]


def test_optionally_keeps_first_occurrence_and_short_keys(spark):
    texts = ["a\nFooter\nééé\nfooter", "footer\nééé\nb", f"{LONG_TEXT}\nFOOTER"]
    deduped_df = drop_duplicate_lines(
        documents(spark, texts), 2, min_key_length=4, keep_first=True
    )
    assert collect_column_by_id(deduped_df, "text") == [
        "a\nFooter\nééé",
        "ééé\nb",
        LONG_TEXT,
    ]


def test_handles_documents_with_many_duplicate_lines(spark):
    shared_text = "\n".join(map(str, range(100_000)))
    deduped_df = drop_duplicate_lines(
        documents(spark, [f"{shared_text}\nend", shared_text]), min_documents=2
    )
    assert collect_column_by_id(deduped_df, "text") == ["end", ""]


def test_edge_case_rows(spark):
    rows = collect_and_check_passthrough(
        drop_duplicate_lines(
            make_edge_case_documents(spark, "n_lines"), min_documents=2
        )
    )
    actual = {
        doc_id: (row.text, row.n_lines, row.n_dropped) for doc_id, row in rows.items()
    }
    assert [actual[-1], actual[-2], actual[-3]] == [
        (None, 1, 0),
        ("", 1, 0),
        (" \t\r\n\n", 3, 0),
    ]
    assert actual[-5] == ("", 1, 1) and actual[-8] == (LONG_TEXT, 1, 0)


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="two documents"):
        drop_duplicate_lines(documents(spark, ["a"]), min_documents=1)
