"""Column helpers for conditional logic, null handling and aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so the result is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count with 0, e.g. for unmatched rows after an outer join."""
    return F.coalesce(count, F.lit(0))


def first_matching_label(
    rules: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the first matching rule's label, or ``default``. Null conditions do not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in rules.items()))
    )


def map_value(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small literal mapping, returning null if it is missing."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, as_column(key))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the group's non-null value with the lowest ``order_by``."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the group's non-null value with the highest ``order_by``."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the group's non-null value with the highest ``count``, or the smallest if tied."""
    ranked = F.struct(
        (-as_column(count)).alias("rank"), as_column(value).alias("value")
    )
    return F.min(F.when(as_column(value).isNotNull(), ranked))["value"]
