"""Constants and column helpers for database object kinds and dispositions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.logic import ColumnOrName, as_column, map_value

# Display names by catalog kind code. Codes are case-sensitive.
KIND_NAMES = {
    "r": "Table",
    "i": "Index",
    "S": "Sequence",
    "v": "View",
    "m": "Materialized View",
    "c": "Type",
    "t": "TOAST",
    "f": "Foreign Table",
    "p": "Function",
}
(
    TABLE,
    INDEX,
    SEQUENCE,
    VIEW,
    MATERIALIZED_VIEW,
    TYPE,
    TOAST,
    FOREIGN_TABLE,
    FUNCTION,
) = KIND_NAMES
SCHEMA = "n"

# Relations that can be reassigned directly. Indexes and TOAST tables inherit their table's owner.
MOVABLE_RELATIONS = (TABLE, SEQUENCE, VIEW, MATERIALIZED_VIEW, TYPE)

# Options for handling the objects owned by a dropped role.
LEAVE = "as_is"
DROP = "drop"
DROP_CASCADE = "drop_c"
REASSIGN_DISPOSITIONS = ("assign", "xfer")
DISPOSITIONS = (LEAVE, DROP, DROP_CASCADE, *REASSIGN_DISPOSITIONS)


def is_kind(*kind_codes: str) -> Column:
    """Check whether a catalog row has one of the given kind codes."""
    return F.col("kind_code").isin(*kind_codes)


def kind_name(kind_code: ColumnOrName) -> Column:
    """Return the display name for a kind code, or null for schemas and unknown codes."""
    return map_value(kind_code, KIND_NAMES)


def parse_kind_code(raw_kind: ColumnOrName) -> Column:
    """Return the code for a kind name, ignoring case and padding, or null if it is unknown."""
    codes_by_name = {name.upper(): code for code, name in KIND_NAMES.items()}
    return map_value(F.upper(F.trim(raw_kind)), codes_by_name)


def format_data_type(data_type: ColumnOrName, char_len: ColumnOrName) -> Column:
    """Format a column type as it appears in DDL, e.g. ``character varying(30)``."""
    length_suffix = F.concat(F.lit("("), as_column(char_len).cast("string"), F.lit(")"))
    return F.concat_ws("", data_type, length_suffix)


def normalise_disposition(raw: ColumnOrName) -> Column:
    """Normalize a disposition to its canonical spelling. Null defaults to reassignment."""
    return F.coalesce(
        F.translate(F.lower(F.trim(raw)), "-", "_"), F.lit(REASSIGN_DISPOSITIONS[0])
    )
