"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import coalesce_zero
from rollbook.llm.frames import join_as_struct, broadcast_if_small, temp_column_name
from rollbook.operators.ordered import (
    with_preceding_count,
    with_range_slice,
    with_sliced_preceding_sum,
)
from rollbook.sources.scratch import materialize, materialize_with_metrics


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce_zero(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    sort_key = F.struct(F.col("source").isNull().alias("is_null"), "source").alias(
        "order"
    )
    ranked_sources = with_preceding_count(
        docs.select("source", sort_key).distinct(), [], "order", "place"
    )
    return ranked_sources.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``source``, ``size``) to include.

    A budget of ``volume`` times the total size is split across sources by their ``weight`` in
    ``weights``. Each ``target`` is capped at ``max_copies`` times its ``source_size``, and the
    excess is redistributed. Also adds ``source_size``, ``target`` and ``taken`` (copies * size).

    Each document first gets as many copies as its whole source fits into the target. The remainder
    is sampled with probability proportional to ``priority``, by default log(1 + size), which
    favours full documents over stubs. Documents are ranked by random odds over inclusion odds, and
    the sample is the prefix whose total size is closest to the remainder, so a source misses its
    target by at most half a document. Sampling is hash-based and deterministic.

    All rows are preserved. A null source forms its own stratum, and a null size counts as 0.
    Sources without a positive weight get no copies; if a source has several weights, the maximum
    is used. Documents with a null or non-positive priority get only the whole copies. Rows with the
    same id (including null), source, size and priority tie and are sampled as one large document.
    Empty input gives empty output.
    """
    size = coalesce_zero("size").cast("long")
    stratum = F.struct("source")
    priority = F.greatest(F.log1p(size) if priority is None else priority, F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
    ) / 2**52
    unit_columns = {
        "stratum": stratum,
        "size": size,
        "priority": priority,
        "luck": uniform_draw,
    }
    units = materialize(
        docs.select(*(column.alias(name) for name, column in unit_columns.items()))
    )
    quotas = _compute_quotas(units, weights, volume, max_copies)

    plan_col = temp_column_name()
    plan = F.col(plan_col)
    is_sampled = (priority > 0) & (
        _sampling_rank(plan, priority, uniform_draw) < plan["cutoff"]
    )
    copies = plan["whole_copies"] + is_sampled.cast("int")
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * size,
    }
    return (
        join_as_struct(docs, stratum, _with_cutoffs(quotas, units), plan_col)
        .withColumns(output_columns)
        .drop(plan_col)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` number."""
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return mixed_docs.filter(F.col("copies") > 0).withColumn("copy", copy_number)


def _compute_quotas(
    units: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, split into whole copies and a ``remainder`` to sample."""
    weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.max("weight").alias("w")
    )
    # Sum as decimals so that the result does not depend on row order.
    weighted_size = F.sum(
        (F.col("priority") * F.col("size")).cast("decimal(38,9)")
    ).cast("double")
    sources, totals = materialize_with_metrics(
        units.groupBy("stratum")
        .agg(
            F.sum("size").alias("source_size"),
            weighted_size.alias("mass"),
            F.count("*").alias("rows"),
        )
        .join(weights, "stratum", "left")
        .withColumn("weight", F.greatest(F.col("w").cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_copies),
        size=coalesce_zero(F.sum("source_size")),
    )
    size_per_weight = _solve_water_filling(sources, volume * totals["size"])
    target = F.least(F.col("cap").cast("double"), F.col("weight") * size_per_weight)
    whole_copies = coalesce_zero(F.floor(F.try_divide(target, "source_size"))).cast(
        "int"
    )
    remainder = F.greatest(target - whole_copies * F.col("source_size"), F.lit(0.0))
    return sources.select(
        "stratum",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        remainder.alias("remainder"),
        coalesce_zero(F.try_divide(remainder, "mass")).alias("chance_per_priority"),
        F.pow(2, F.ceil(F.log2("rows") / 2)).alias("bins"),
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the size per unit of weight at which the capped targets exhaust the budget.

    Sources reach their caps in order of cap / weight. Assuming that exactly the first n are capped
    gives an underestimate for every n except the correct one, so the maximum is the solution.
    """
    weighted_df = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.expr("cap / weight")
    )
    sliced_df, totals = materialize_with_metrics(
        with_range_slice(weighted_df, [], "full_at"), weight=F.sum("weight")
    )
    prefix_sums = with_sliced_preceding_sum(
        sliced_df, [], "full_at", full=F.col("cap"), spent=F.col("weight")
    )
    size_per_weight = F.try_divide(
        budget - F.col("full"), F.lit(totals["weight"]) - F.col("spent")
    )
    return prefix_sums.agg(F.max(size_per_weight)).first()[0] or 0.0


def _sampling_rank(plan: Column, priority: Column, uniform_draw: Column) -> Column:
    """Return q / (1 + q), where q is the ratio of random odds to inclusion odds.

    The rank ranges from 0 (inclusion is certain) to 1 (inclusion is impossible).
    """
    inclusion_prob = F.least(priority * plan["chance_per_priority"], F.lit(1.0))
    numerator = uniform_draw * (1 - inclusion_prob)
    return numerator / (numerator + inclusion_prob * (1 - uniform_draw))


def _with_cutoffs(quotas: DataFrame, units: DataFrame) -> DataFrame:
    """Add each source's ``cutoff``, the lowest rank excluded from its sample.

    To avoid sorting a whole source, sizes are summed into about sqrt(rows) bins by rank, and only
    the bin containing the cutoff is searched. The number of bins is a power of two so that the bin
    edges are exact in floating point.
    """
    rank = _sampling_rank(F.col("plan"), F.col("priority"), F.col("luck"))
    bin_index = F.floor(rank * F.col("plan.bins"))
    remainder = F.col("plan.remainder")

    def compute_cumulative_sizes(df: DataFrame, sort_key: Column) -> DataFrame:
        sizes_df = df.groupBy("plan", sort_key.alias("order")).agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("plan.stratum").orderBy("order")
        )
        return sizes_df.withColumn("before", running_total - F.col("size"))

    def maybe_broadcast(plans: DataFrame) -> DataFrame:
        return broadcast_if_small(
            plans, row_bytes=256 + 2 * coalesce_zero(F.octet_length("stratum.source"))
        )

    cutoff_bins = (
        compute_cumulative_sizes(
            join_as_struct(units, F.col("stratum"), maybe_broadcast(quotas), "plan"),
            bin_index,
        )
        .filter(F.col("before") <= remainder)
        .groupBy("plan")
        .agg(F.max("order").alias("last_bin"), F.max("before").alias("in_earlier_bins"))
        .select("plan.*", "last_bin", "in_earlier_bins")
    )
    units_with_plan = join_as_struct(
        units, F.col("stratum"), maybe_broadcast(cutoff_bins), "plan"
    )
    midpoint = F.col("plan.in_earlier_bins") + F.col("before") + F.col("size") / 2
    min_excluded_rank = F.min(F.when(midpoint >= remainder, F.col("order")))
    bin_end = (F.col("plan.last_bin") + 1) / F.col("plan.bins")
    return maybe_broadcast(
        compute_cumulative_sizes(
            units_with_plan.filter(bin_index == F.col("plan.last_bin")), rank
        )
        .groupBy("plan")
        .agg(min_excluded_rank.alias("left_out"))
        .select("plan.*", F.coalesce("left_out", bin_end).alias("cutoff"))
    )
