"""Helpers for comparing DataFrames with reference SQL queries run by DuckDB on the same files."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats and making lists hashable."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalize, rows))


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())
