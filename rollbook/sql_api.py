"""Expose the reports and helper functions to Spark SQL."""

from pyspark.sql import SparkSession

from rollbook import catalogue

_VERSION_PART = "try_cast(get(split({version} || '.0', '[.]'), {index}) AS INT)"
_MAJOR, _MINOR = (
    " - ".join(
        _VERSION_PART.format(version=version, index=index) for version in ("a", "b")
    )
    for index in (0, 1)
)

# SQL equivalents of the column functions with the same names. Spark inlines them into the query.
_FUNCTIONS = {
    "fold(name STRING)": """if(name LIKE '"%"', substr(name, 2, length(name) - 2), lower(name))""",
    "strip_schema(name STRING)": "substr(name, instr(name, '.') + 1)",
    "change_time_zone(moment TIMESTAMP_NTZ, to_zone STRING, from_zone STRING DEFAULT 'UTC')": (
        "convert_timezone(from_zone, to_zone, moment)"
    ),
    "version_text(n INT)": """
        concat(n DIV 10000, '.', if(
            n >= 100000, string(n % 10000), concat(n % 10000 DIV 100, '.', n % 100)
        ))
    """,
    "compare_versions(a STRING, b STRING, major_only BOOLEAN DEFAULT false)": (
        f"if(NOT major_only AND {_MAJOR} = 0, {_MINOR}, {_MAJOR})"
    ),
}


def register_functions(spark: SparkSession) -> None:
    """Register the identifier, time zone and version helpers as temporary SQL functions."""
    for signature, body in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(spark: SparkSession, data_dir: str, *report_names: str) -> None:
    """Register the given reports as temporary views over the current warehouse snapshot."""
    reports = catalogue.discover_entry_points("reports")
    for name in report_names:
        reports[name](spark, data_dir).createOrReplaceTempView(name)
