"""Parallel first-come, first-served resolution of conflicting resource claims."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import with_shuffle_hint, with_group_min
from rollbook.sources.scratch import materialize_with_metrics


def resolve_claim_conflicts(
    claims: DataFrame, resource_cols: list[str], order_col: str
) -> DataFrame:
    """Return the claims accepted greedily by ``order_col``, each taking all its resources or none.

    ``resource_cols`` must be non-null and ``order_col`` must be unique. Each iteration accepts the
    claims that rank first for all their resources and rejects those that conflict with them, which
    may unblock others. The result matches sequential processing exactly (Blelloch, Fineman and
    Shun, "Greedy Sequential Maximal Independent Set and Matching are Parallel on Average", 2012).
    """
    columns, accepted_dfs = claims.columns, []
    while True:
        ranked = claims.withColumn("wins", F.lit(True))
        for resource_col in resource_cols:
            ranked = (
                with_group_min(
                    with_shuffle_hint(ranked),
                    [resource_col],
                    order_col,
                    "first_in_line",
                )
                .withColumn(
                    "wins", F.col("wins") & (F.col(order_col) == F.col("first_in_line"))
                )
                .drop("first_in_line")
            )
        ranked, metrics = materialize_with_metrics(
            ranked, waiting=F.count_if(~F.col("wins"))
        )
        accepted_dfs.append(ranked.filter("wins").select(*columns))
        if not metrics["waiting"]:
            return reduce(DataFrame.unionByName, accepted_dfs)
        claims = ranked.filter(~F.col("wins")).select(*columns)
        for resource_col in resource_cols:
            claims = claims.join(
                with_shuffle_hint(accepted_dfs[-1].select(resource_col)),
                resource_col,
                "left_anti",
            )
