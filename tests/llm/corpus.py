"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "key",
        "keys",
        "count",
        "first",
        "numbers",
        "label",
        "draw",
        "order",
        "plan",
    ),
    *(
        "stratum",
        "weight",
        "leader",
        "stays",
        "n",
        "given",
        "pattern",
        "hits",
        "shard",
        "a.b",
    ),
)


def words(
    seed, count, syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "ve", "zu")
):
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count=120, **kwargs):
    """Generate ``count`` random words, grouped into ten-word sentences."""
    tokens = words(seed, count, **kwargs)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


LONG_TEXT = generate_text("long", 150_000)

EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, "", "xx", "web"),
    (-3, " \t\r\n\n", "xx", None),
    (-4, "?! 123", None, "web"),
    (None, generate_text("nameless"), "xx", "web"),
    (None, None, None, None),
    *[(-5, generate_text("repeated"), "xx", "web")] * 2,
    (-6, generate_text("one text"), "xx", "web"),
    (-6, generate_text("another text"), "xx", "books"),
    (-7, "İstanbul ǅ ß 漢字 नमस्ते \0 😀", "xx", "web"),
    (-8, LONG_TEXT, "xx", "books"),
]


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df, *result_cols):
    """Add a sentinel column for each name in ``CONFLICTING_COLUMNS`` and ``result_cols``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *result_cols)}
    )


def make_edge_case_documents(spark, *result_cols):
    """Create a DataFrame from ``EDGE_CASE_ROWS`` with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA), *result_cols
    )


def collect_and_check_passthrough(df):
    """Assert that all edge-case rows and passthrough columns are preserved; return rows by ID."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in EDGE_CASE_ROWS
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    return {row.doc_id: row for row in rows}


def collect_column_by_id(df, column):
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
