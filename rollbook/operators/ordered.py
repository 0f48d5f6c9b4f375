"""Running aggregates that avoid sending all rows of a key to a single task.

Rows are range-partitioned into slices of roughly equal size. A window runs within each slice, and
one summary row per slice carries the result forward to later slices of the same key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import ColumnOrName, coalesce_zero
from rollbook.sources.scratch import materialize


def with_range_slice(
    df: DataFrame, keys: list[str], *order_cols: ColumnOrName
) -> DataFrame:
    """Add ``slice``, a range partition id that is non-decreasing in ``order_cols`` within a key.

    Partition boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*keys, *order_cols).withColumn(
        "slice", F.spark_partition_id()
    )


def with_preceding_max(
    df: DataFrame, keys: list[str], order_col: str, **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its maximum over the key's preceding rows.

    ``order_col`` must be unique within a key. To get the latest value, pass a struct with
    ``order_col`` as its first field.
    """
    sliced_df = materialize(with_range_slice(df, keys, order_col))
    return with_sliced_preceding_max(sliced_df, keys, order_col, **values).drop("slice")


def with_sliced_preceding_max(
    sliced_df: DataFrame, keys: list[str], order_col: str, **values: Column
) -> DataFrame:
    """Like ``with_preceding_max``, for rows that already have a stable ``slice``."""
    return _aggregate_preceding(sliced_df, keys, order_col, values, F.max, F.greatest)


def with_sliced_preceding_sum(
    sliced_df: DataFrame, keys: list[str], order_col: str, **values: Column
) -> DataFrame:
    """Add the sum over the preceding rows of the same key. Requires a stable ``slice``."""
    return _aggregate_preceding(
        sliced_df,
        keys,
        order_col,
        values,
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b),
    )


def with_preceding_count(
    df: DataFrame, keys: list[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the count of the key's preceding rows. ``order_col`` must be unique within a key."""
    sliced_df = materialize(with_range_slice(df, keys, order_col))
    return with_sliced_preceding_sum(
        sliced_df, keys, order_col, **{output_col: F.lit(1)}
    ).drop("slice")


def find_running_total_peaks(
    changes: DataFrame,
    keys: list[str],
    order_col: str,
    period: Column | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Find the peaks of the running total of ``change``, starting at 0 and ordered by ``order_col``.

    Ties in ``order_col`` are sorted by ascending ``change``, so decreases apply before increases.

    Returns one row per key and ``period`` (a non-decreasing function of ``order_col``). ``peak`` is
    the highest running total after any change, and ``peak_at`` is the first ``order_col`` value at
    which it was reached. The columns named in ``totals`` are summed. Each task processes either
    one slice or one row per slice and period.
    """
    sums = [F.sum(name).alias(name) for name in totals]
    # Substituting a constant for a missing period would add two more sorts per slice.
    period_cols = {} if period is None else {"period": period}
    partition_cols = ["slice", *keys, *period_cols]
    sort_cols = [order_col, "change"]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Break ties by source partition id so that identical rows can be split across slices.
    sliced_df = with_range_slice(changes, keys, *sort_cols, F.spark_partition_id())
    slice_summaries = (
        # The window shuffles the slices again, and sorted rows compress far better.
        sliced_df.sortWithinPartitions(*keys, *sort_cols)
        .withColumns(period_cols)
        .withColumn("level", F.sum("change").over(running_window))
        .groupBy(*partition_cols)
        .agg(
            F.sum("change").alias("change"),
            *_peak_aggregates(F.col("level"), order_col),
            *sums
        )
    )
    offset = coalesce_zero(
        F.sum("change").over(_preceding_rows_window(keys, "slice", *period_cols))
    )
    return (
        slice_summaries.withColumn("level", offset + F.col("peak"))
        .groupBy(*keys, "period" if period_cols else F.lit(0).alias("period"))
        .agg(*_peak_aggregates(F.col("level"), "peak_at"), *sums)
    )


def _peak_aggregates(running_total: Column, order_col: str) -> list[Column]:
    return [
        F.max(running_total).alias("peak"),
        F.min_by(order_col, F.struct(-running_total, order_col)).alias("peak_at"),
    ]


def _preceding_rows_window(keys: list[str], *order_cols: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    sliced_df: DataFrame,
    keys: list[str],
    order_col: str,
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_summaries = sliced_df.groupBy("slice", *keys).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    preceding_slices = _preceding_rows_window(keys, "slice")
    carryover = F.struct(
        *(aggregate(F.col(n)).over(preceding_slices).alias(n) for n in values)
    )
    # Only a slice's first key can start in an earlier slice, so this has at most one row per slice.
    carryover_df = slice_summaries.select(
        "slice",
        *keys,
        F.when(F.count("*").over(preceding_slices) > 0, carryover).alias("carried")
    ).filter(F.col("carried").isNotNull())
    slice_window = _preceding_rows_window(["slice", *keys], order_col)
    running_aggregates = {
        name: combine(aggregate(value).over(slice_window), F.col("carried")[name])
        for name, value in values.items()
    }
    joined = sliced_df.join(F.broadcast(carryover_df), ["slice", *keys], "left")
    return joined.withColumns(running_aggregates).drop("carried")
