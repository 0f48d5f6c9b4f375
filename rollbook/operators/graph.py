"""Graph algorithms implemented as iterative joins. Each runs to convergence with no depth limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import ColumnOrName, as_column
from rollbook.operators.joins import (
    skew_join,
    can_broadcast,
    with_shuffle_hint,
    union_all,
)
from rollbook.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Steps between materializations when the edges are broadcast, and buckets per shuffle partition.
_BROADCAST_STEPS, _LANES_PER_PARTITION = 8, 8
_BYTES_PER_FIELD = 16
# Each step broadcasts its own frontier, so this many must fit within the broadcast threshold.
_FRONTIERS_PER_LIMIT = 16


class Graph:
    """A directed graph whose edges lead from ``source`` to the nodes in ``target_cols``.

    The size of the edges is estimated first. A large graph is materialized once and shuffled only
    in steps with a large frontier. A small graph is broadcast, so a task can run multiple steps.

    Duplicate edges never change a result, but each is traversed by every search that reaches it.
    Deduplicating with ``drop_copies`` is therefore worth the shuffle if there are many searches.
    """

    def __init__(
        self,
        edges: DataFrame,
        target_cols: Sequence[ColumnOrName] = ("target",),
        drop_copies: bool = False,
    ):
        total_bytes = F.sum(_estimate_row_bytes(edges))
        graph_edges = edges.distinct() if drop_copies else edges
        if can_broadcast(edges.sparkSession, edges.agg(total_bytes).first()[0]):
            self._edges = F.broadcast(graph_edges)
            self._steps = _BROADCAST_STEPS
        else:
            self._edges = materialize(graph_edges)
            self._steps = 1
        self._to = [as_column(target) for target in target_cols]

    def reachable(
        self,
        start_nodes: DataFrame,
        source_key: Column | None = None,
        only_if: Column | None = None,
    ) -> DataFrame:
        """Run a breadth-first search from multiple start nodes in parallel.

        ``start_nodes`` has a ``node`` column; its other columns identify the search for each row.
        The result has one row per search and reachable node, including the start nodes, with the
        shortest distance as ``depth``. Each step follows the edges whose source equals
        ``source_key`` (``node`` by default) and that satisfy ``only_if``.

        Only the frontier is joined, and it is deduplicated after every step, so neither cycles nor
        multiple paths through a hub multiply rows. Each iteration writes only new nodes. Visited
        nodes are excluded by the same aggregation, since a join might broadcast all of them.
        """
        search_cols = [name for name in start_nodes.columns if name != "node"]
        join_key = F.col("node") if source_key is None else source_key
        edge_filter = F.lit(True) if only_if is None else only_if
        frontier = reached = start_nodes.withColumn("depth", F.lit(0))
        visited_dfs, visited_depth, depth = [], -1, 0
        if self._steps > 1:
            reached = frontier.unionByName(
                self._walk(frontier, search_cols, join_key, edge_filter)
            )
            depth = self._steps
        while True:
            grouped = union_all(reached, *visited_dfs).groupBy(*search_cols, "node")
            new_nodes = grouped.agg(F.min("depth").alias("depth")).filter(
                F.col("depth") > visited_depth
            )
            is_frontier = F.col("depth") == depth
            frontier_bytes = F.sum(F.when(is_frontier, _estimate_row_bytes(new_nodes)))
            materialized, metrics = materialize_with_metrics(
                new_nodes, frontier_bytes=frontier_bytes
            )
            visited_dfs.append(materialized)
            if not metrics["frontier_bytes"]:
                return union_all(*visited_dfs)
            frontier = materialized.filter(is_frontier)
            if self._steps > 1:
                reached = self._walk(frontier, search_cols, join_key, edge_filter)
            else:
                reached = self._step(
                    frontier,
                    metrics["frontier_bytes"],
                    search_cols,
                    join_key,
                    edge_filter,
                )
            visited_depth, depth = depth, depth + self._steps

    def _step(
        self,
        frontier: DataFrame,
        frontier_bytes: int,
        search_cols: list[str],
        join_key: Column,
        edge_filter: Column,
    ) -> DataFrame:
        """Expand the frontier by one step in a large graph, broadcasting the frontier if small."""
        is_small = can_broadcast(
            frontier.sparkSession, frontier_bytes * _FRONTIERS_PER_LIMIT
        )
        hinted_frontier = (
            F.broadcast(frontier) if is_small else with_shuffle_hint(frontier)
        )
        joined = hinted_frontier.join(
            self._edges, (join_key == F.col("source")) & edge_filter
        )
        node = F.explode(F.array(*self._to))
        depth = F.col("depth") + 1
        reached = joined.select(*search_cols, node.alias("node"), depth.alias("depth"))
        return reached.filter("node IS NOT NULL")

    def _walk(
        self,
        frontier: DataFrame,
        search_cols: list[str],
        join_key: Column,
        edge_filter: Column,
    ) -> DataFrame:
        """Expand the frontier by multiple steps in a broadcast graph.

        Rows are hashed into buckets (``lane``) and deduplicated within each without a shuffle.
        """
        is_fresh = F.col("is_fresh")
        has_edge = F.col("source").isNotNull()
        join_condition = (F.when(is_fresh, join_key) == F.col("source")) & edge_filter
        visited_node = F.struct("node", "depth", F.lit(False).alias("is_fresh"))
        neighbour_fields = (F.col("depth") + 1).alias("depth"), F.lit(True).alias(
            "is_fresh"
        )
        neighbours = [
            F.struct(F.when(has_edge, node).alias("node"), *neighbour_fields)
            for node in self._to
        ]
        # The frontier makes up most of the rows and is already recorded, so the first step drops it.
        expansions = [F.inline(F.array(*neighbours))]
        expansions += [F.inline(F.array(visited_node, *neighbours))] * (self._steps - 1)
        # Group by a struct: with only plain columns, each aggregate would hold a page of memory.
        node_key = F.struct("node").alias("place")
        agg_exprs = F.min("depth").alias("depth"), F.bool_and(is_fresh).alias(
            "is_fresh"
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                df.groupBy("lane", *search_cols, node_key)
                .agg(*agg_exprs)
                .selectExpr("*", "place.node")
            )

        num_partitions = int(
            frontier.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket = F.pmod(
            F.xxhash64(*search_cols, "node"), _LANES_PER_PARTITION * num_partitions
        )
        reached = frontier.withColumns(
            {"lane": bucket, "is_fresh": F.lit(True)}
        ).repartition("lane")
        for expansion in expansions:
            joined = deduplicate(reached).join(self._edges, join_condition, "left")
            reached = joined.select("lane", *search_cols, expansion).filter(
                "node IS NOT NULL"
            )
        return reached.select(*search_cols, "node", "depth")


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    return F.octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    The label is the component's minimum node, which is itself omitted from the result. Uses the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converges in few iterations even for long chains.
    """
    edges = undirected_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    checkpointer = IterationCheckpointer()
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        )
        symmetric_edges, metrics = checkpointer.write(
            _with_min_neighbour(symmetric_edges),
            unsettled=F.count_if(
                (F.col("least") < F.col("node")) & (F.col("least") != F.col("other"))
            ),
        )
        large_star_edges = symmetric_edges.filter(
            F.col("other") > F.col("node")
        ).select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        if not metrics["unsettled"]:
            return large_star_edges.distinct().withColumnRenamed("other", "component")
        small_star_node = F.when(
            F.col("other") == F.col("least"), F.col("node")
        ).otherwise(F.col("other"))
        edges = (
            _with_min_neighbour(large_star_edges)
            .select(small_star_node.alias("node"), F.col("least").alias("other"))
            .distinct()
        )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return skew_join(
        edges, edges.groupBy("node").agg(F.min("other").alias("least")), "node"
    )


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` until it is null, using pointer doubling.

    Every ``next`` must be a node, and the graph must be acyclic. Returns each node with the
    ``last`` node of its chain and the number of ``steps`` to it.
    """
    chains = edges.select(
        "node",
        F.coalesce("next", "node").alias("last"),
        F.col("next").isNotNull().cast("long").alias("steps"),
        F.col("next").isNull().alias("arrived"),
    )
    checkpointer = IterationCheckpointer()
    while True:
        pointer_lookup = chains.select(
            F.col("node").alias("last"),
            F.struct("last", "steps", "arrived").alias("onward"),
        )
        advanced = skew_join(chains, with_shuffle_hint(pointer_lookup), "last").select(
            "node",
            "onward.last",
            (F.col("steps") + F.col("onward.steps")).alias("steps"),
            "onward.arrived",
        )
        chains, metrics = checkpointer.write(
            advanced, under_way=F.count_if(~F.col("arrived"))
        )
        if not metrics["under_way"]:
            return chains.drop("arrived")


def find_chain_successors(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each ``node`` in ``start_nodes`` with every ``follower`` reachable through ``next``.

    Uses pointer doubling. The graph must be acyclic, with at most one outgoing edge per node.
    """
    pointers = edges.selectExpr("node", "next AS follower", "true AS is_jump")
    successors = start_nodes.selectExpr("node", "node AS follower", "false AS is_jump")
    while True:
        pointer_lookup = pointers.selectExpr("node AS follower", "follower AS onward")
        advanced = skew_join(
            successors.union(pointers), pointer_lookup, "follower", "inner"
        )
        advanced, metrics = materialize_with_metrics(
            advanced.selectExpr("node", "onward AS follower", "is_jump"),
            jumps=F.count_if("is_jump"),
            followers=F.count_if(~F.col("is_jump")),
        )
        successors = successors.union(advanced.filter("NOT is_jump"))
        pointers = advanced.filter("is_jump")
        if not (metrics["jumps"] and metrics["followers"]):
            return successors.filter("node <> follower").drop("is_jump")
