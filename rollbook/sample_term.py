"""Usage examples for the sample warehouses, which cover one course's autumn 2024 term.

Each function calls a date- or user-dependent entry point with that term's values.
These are examples to copy; nothing else in the library uses them.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import log_import, nightly, removal, rollover
from rollbook.reports import activity, catalog, logs, profiles, sessions

FIRST_DAY = date(2024, 9, 2)
LAST_DAY = date(2024, 11, 24)
MIDTERM_UTC = datetime(2024, 10, 21)
LAB_HOUR_UTC = datetime(2024, 10, 24, 19)
STUDENT, LEAD_INSTRUCTOR = "labkiosk", "HeadTutor"
ASSIGNMENT = (
    ("Parcel", "ID"),
    ("parcel", "WEIGHT"),
    ("courier", "label"),
    ("depot", '"Total Due"'),
)


def import_connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity table after the import on the last day of term."""
    return log_import.import_connection_log(spark, data_dir, today=LAST_DAY)


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily summary of the rows added by the import on the last day of term."""
    return log_import.import_summary(spark, data_dir, today=LAST_DAY)


def import_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new activity table from the whole term's log files."""
    return log_import.import_log_backfill(
        spark, data_dir, start_date=FIRST_DAY, today=LAST_DAY
    )


def release_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log files whose rows have been persisted as of the last day of term."""
    return log_import.release_log_files(spark, data_dir, today=LAST_DAY)


def nightly_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals after the term's final nightly refresh."""
    return nightly.nightly_activity_refresh(spark, data_dir, today=LAST_DAY)


def log_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of the term's daily log files can be loaded."""
    return logs.log_file_status(spark, data_dir, start_date=FIRST_DAY, today=LAST_DAY)


def import_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting point for an import on the last day of term."""
    return logs.import_progress(spark, data_dir, today=LAST_DAY)


def purgeable_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log files that can be purged on the last day of term."""
    return logs.purgeable_logs(spark, data_dir, today=LAST_DAY)


def my_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity summary visible to the lab's shared student account."""
    return activity.my_activity_summary(spark, data_dir, caller=STUDENT)


def my_ddl_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DDL statements visible to the lab's shared student account."""
    return activity.my_ddl_activity(spark, data_dir, caller=STUDENT)


def my_connection_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections visible to the lab's shared student account."""
    return activity.my_connection_activity(spark, data_dir, caller=STUDENT)


def my_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged activity feed visible to the lab's shared student account."""
    return activity.my_activity(spark, data_dir, caller=STUDENT)


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions that were open at the start of a busy lab hour."""
    return sessions.open_sessions(spark, data_dir, at_utc=LAB_HOUR_UTC)


def predict_inactive_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's risk of being inactive for the next two weeks, as of midterm."""
    return profiles.predict_inactive_students(spark, data_dir, cutoff_utc=MIDTERM_UTC)


def is_column_defined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the assignment's columns each student has created."""
    return catalog.is_column_defined(spark, data_dir, wanted=ASSIGNMENT)


def drop_all_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all students at the end of term, reassigning their objects to the lead instructor."""
    return removal.drop_all_students(spark, data_dir, new_owner=LEAD_INSTRUCTOR)


def term_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll over to the next term, reassigning departing users' objects to the lead instructor."""
    return rollover.term_rollover(spark, data_dir, new_owner=LEAD_INSTRUCTOR)
