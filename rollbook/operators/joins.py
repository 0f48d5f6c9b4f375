"""Join and union helpers. Many-to-one joins are structured so that Spark can split skewed keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import ColumnOrName, is_true

# Session config key for the maximum measured size, in bytes, of a table that can be broadcast.
BROADCAST_LIMIT_SETTING = "spark.rollbook.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 2**25

_PARTITION_COUNT_UPPER_BOUND = 2**24
_MAX_RANGES = 64


def can_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """Return whether ``size_bytes`` (None for an empty table) is within the broadcast limit."""
    limit = spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    return (size_bytes or 0) <= int(limit)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for use when both sides grow with the warehouse.

    Spark estimates table size from the compressed files. Names compress so well that it would
    otherwise collect and broadcast tables many times larger than its broadcast threshold.
    """
    return df.hint("merge")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join to a table that was just grouped or joined on the same key, allowing AQE skew handling.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, and an already partitioned ``lookup_df`` would skip its shuffle. The
    ``coalesce`` merges no partitions but hides the partitioning, which restores the shuffle. It
    adds no cost if ``lookup_df`` is broadcast instead.
    """
    return df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)


def flag_unique_key_matches(
    df: DataFrame, unique_keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the rows that have a match in ``unique_keys_df``, joining on all of its columns."""
    joined = skew_join(
        df, unique_keys_df.withColumn(flag_col, F.lit(True)), unique_keys_df.columns
    )
    return joined.withColumn(flag_col, is_true(flag_col))


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Deduplicate ``keys_df``, then apply ``flag_unique_key_matches``."""
    return flag_unique_key_matches(df, keys_df.distinct(), flag_col)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, joining on all of its columns."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_anti").select(
        *df.columns
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys_df``, joining on all of its columns."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )


def with_group_min(
    df: DataFrame,
    keys: list[str],
    value_col: ColumnOrName,
    output_col: str,
    among: Column | None = None,
) -> DataFrame:
    """Add each group's minimum ``value_col``, computed over the rows that satisfy ``among``.

    A window function would give the same result but would send each whole group to one task.
    """
    filtered = df if among is None else df.filter(among)
    return skew_join(
        df, filtered.groupBy(*keys).agg(F.min(value_col).alias(output_col)), keys
    )


def intersect_set_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame, member_col: str
) -> DataFrame:
    """Return the intersection of each pair of sets, with one row per shared member.

    ``left`` and ``right`` list set members in ``member_col`` and identify the set by their other
    columns; ``pairs`` has the key columns of both. Only the smaller set of each pair is expanded,
    so its size bounds the cost even when the other set is very large.
    """
    set_keys = [side.drop(member_col).columns for side in (left, right)]
    sized_pairs = pairs
    for side, key, size_col in zip(
        (left, right), set_keys, ("left_size", "right_size"), strict=True
    ):
        sized_pairs = skew_join(
            sized_pairs,
            side.groupBy(*key).agg(F.count("*").alias(size_col)),
            key,
            "inner",
        )
    left_is_smaller = F.col("left_size") <= F.col("right_size")
    return union_all(
        sized_pairs.filter(left_is_smaller)
        .join(left, set_keys[0])
        .join(right, [*set_keys[1], member_col]),
        sized_pairs.filter(~left_is_smaller)
        .join(right, set_keys[1])
        .join(left, [*set_keys[0], member_col]),
    ).select(*pairs.columns, member_col)


def filter_to_batch_ranges(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to a few ranges of ``column`` that cover the batch's values.

    If the column increases over time, Parquet statistics let Spark skip most of a long history
    before joining it to the batch. This works for dates and for session ids, which are prefixed
    with their start time. It does not work for timestamps without time zone, as Spark uses no
    statistics for that type. Dates in different months and strings with different prefixes usually
    get separate ranges, so one late-arriving row does not force a scan of everything in between.
    """
    value = F.col(column)
    data_type = batch_df.schema[column].dataType.simpleString()
    bucket_key_by_type = {
        "string": F.substring(value, 1, 3),
        "date": F.trunc(value, "month"),
    }
    bucket = F.pmod(F.hash(bucket_key_by_type.get(data_type, F.lit(0))), _MAX_RANGES)
    bounds = (
        batch_df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    ranges = []
    for low, high in sorted(row[1:] for row in bounds):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(high, ranges[-1][1])
        else:
            ranges.append([low, high])
    return stored_df.filter(
        reduce(or_, (value.between(*interval) for interval in ranges), F.lit(False))
    )
