"""Read and parse the registrar's class rosters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize


@dataclass(frozen=True)
class RosterLayout:
    """Schema (in file order) and column mapping for a school's roster files."""

    schema: str = """
        last_name string, first_name string, middle_name string, student_no string,
        reg_status string, study_level string, degree_name string, program_name string,
        major string, class_year string, credits int, email string"""
    email: str = "email"
    name_parts: tuple[str, ...] = ("first_name", "middle_name", "last_name")
    extra_info: str = "student_no"


STANDARD_LAYOUT = RosterLayout()


def read_roster_files(
    spark: SparkSession, roster_dir: str, layout: RosterLayout
) -> DataFrame:
    """Read the roster CSV files in a directory, each with a header and one line per person.

    Adds ``roster_file`` and a ``row_id`` that increases by file name, then by line.
    """
    reader = spark.read.schema(layout.schema).options(header=True, escape='"')
    roster = reader.csv(str(roster_dir), pathGlobFilter="*.csv").withColumns(
        {
            "roster_file": F.col("_metadata.file_name"),
            "row_id": F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ),
        }
    )
    sorted_roster = roster.orderBy("roster_file", "row_id")
    return materialize(
        sorted_roster.withColumn("row_id", F.monotonically_increasing_id())
    )


def parse_roster_entries(roster: DataFrame, layout: RosterLayout) -> DataFrame:
    """Return (row_id, roster_file, user_name, full_name, extra_info) for each roster row.

    The user name is the lower-cased part of the email address before the ``@``.
    """
    email = F.trim(layout.email)
    empty_string = F.lit("")
    name_parts = (F.nullif(F.trim(part), empty_string) for part in layout.name_parts)
    return roster.select(
        "row_id",
        "roster_file",
        F.when(email.contains("@"), F.lower(F.substring_index(email, "@", 1))).alias(
            "user_name"
        ),
        F.nullif(F.concat_ws(" ", *name_parts), empty_string).alias("full_name"),
        F.col(layout.extra_info).cast("string").alias("extra_info"),
    )
