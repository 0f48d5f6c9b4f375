"""Formatting and comparison of database server versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.logic import ColumnOrName, as_column, first_matching_label

_FIRST_TWO_PART_VERSION = 100_000


def version_text(version_num: ColumnOrName) -> Column:
    """Format a numeric version as a dotted string, e.g. 90105 as 9.1.5 and 100001 as 10.1."""
    version_num = as_column(version_num)
    major = F.floor(version_num / 10_000)
    remainder = version_num % 10_000
    parts = F.when(
        version_num >= _FIRST_TWO_PART_VERSION, F.array(major, remainder)
    ).when(
        version_num.isNotNull(),
        F.array(major, F.floor(remainder / 100), remainder % 100),
    )
    return F.array_join(parts.cast("array<string>"), ".")


def compare_versions(
    left: ColumnOrName, right: ColumnOrName, major_only: bool = False
) -> Column:
    """Compare versions: negative if ``left`` is older, zero if equal, positive if newer.

    Returns the major version difference or, if that is 0, the minor version difference. A missing
    minor version defaults to 0, patch versions are ignored, and unparseable input returns null.
    """
    major, minor = (
        _version_part(left, index) - _version_part(right, index) for index in (0, 1)
    )
    return major if major_only else F.when(major == 0, minor).otherwise(major)


def version_standing(
    left: ColumnOrName, right: ColumnOrName, major_only: bool = False
) -> Column:
    """Label the left version as ``before``, ``equal`` or ``after`` relative to the right one."""
    diff = compare_versions(left, right, major_only)
    return first_matching_label(
        {"before": diff < 0, "equal": diff == 0, "after": diff > 0}
    )


def _version_part(version: ColumnOrName, index: int) -> Column:
    return F.get(F.split(F.concat(version, F.lit(".0")), r"\."), index).try_cast("int")
