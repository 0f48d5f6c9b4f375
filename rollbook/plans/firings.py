"""Transform DDL trigger firings into rows of the DDL activity table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import is_null_or_blank
from rollbook.functions.sessions import build_session_id
from rollbook.plans.membership import get_registered_users

# The trigger fires before a statement, which may still be rejected, and again after it succeeds.
BEFORE_STATEMENT = "ddl_command_start"
AFTER_STATEMENT = ("sql_drop", "ddl_command_end")

# The key columns that identify a trigger firing in the stored table.
FIRING_KEY = [
    "statement_id",
    "firing",
    "user_name",
    "statement_started_at_utc",
    "ddl_operation",
    "session_id",
    "backend_start_utc",
]

FIRING_COLUMNS = (
    "statement_id",
    "firing",
    "user_name",
    "statement_started_at_utc",
    "ddl_operation",
    "ddl_object",
    "session_id",
)


def logged_firings(ddl_trigger_event: DataFrame, role_base: DataFrame) -> DataFrame:
    """Return one activity row per firing in which a registered user changed a named object.

    A DROP reports its objects only in its first firing, so it is logged once.
    """
    valid_events = ddl_trigger_event.filter(
        F.col("firing").isin(*AFTER_STATEMENT)
        & ~is_null_or_blank("command_tag")
        & ~is_null_or_blank("object_identity")
    ).select(
        "statement_id",
        "firing",
        "user_name",
        "backend_start_utc",
        F.col("started_at_utc").alias("statement_started_at_utc"),
        F.col("command_tag").alias("ddl_operation"),
        F.col("object_identity").alias("ddl_object"),
        build_session_id("backend_start_utc", "process_id").alias("session_id"),
    )
    return get_first_object_per_firing(valid_events).join(
        get_registered_users(role_base), "user_name", "left_semi"
    )


def get_first_object_per_firing(df: DataFrame) -> DataFrame:
    """Deduplicate to one row per firing, keeping the object whose name sorts first."""
    return df.groupBy(*FIRING_KEY).agg(F.min("ddl_object").alias("ddl_object"))
