"""Iterative graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is written to the shared checkpoint folder, which truncates lineage and limits the
cost of a lost executor to part of one iteration. The results are also read from that folder.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.operators.joins import salted_join
from spoolhouse.sources.scratch import IterationCheckpointer, IterationState


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``, using the minimum node as component ID.

    The minimum node has no row of its own. Uses the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond", which never grows the edge count.
    """
    checkpointer = IterationCheckpointer(input_edges.sparkSession, "components")
    oriented = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = checkpointer.advance(oriented.where("high != low").distinct(), F.lit(True))
    unchanged_steps = 0
    for step in cycle([_large_star, _small_star]):
        next_edges = (
            step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges = checkpointer.advance(next_edges, F.col("moved"))
        unchanged_steps = 0 if edges.unfinished else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    return edges.rows.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _large_star(edges: IterationState) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours = edges.rows.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return _join_edges(edges, min_neighbours, "low").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: IterationState) -> DataFrame:
    """Connect each node and all of its lower neighbours to the minimum of those neighbours."""
    min_neighbours = edges.rows.groupBy("high").agg(F.min("low").alias("least"))
    moved = F.col("low") != F.col("least")
    return _join_edges(edges, min_neighbours, "high").select(
        F.when(moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        moved.alias("moved"),
    )


def _join_edges(edges: IterationState, nodes: DataFrame, join_key: str) -> DataFrame:
    endpoints = edges.rows.select("high", "low")
    return salted_join(endpoints, nodes, [join_key], "left", row_count=edges.row_count)


def roll_up_tree(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute each node's ``root``, ``depth`` and subtree sums from ``(node, parent, *sum_cols)``.

    A node whose parent is null or unknown is a root. If a node's ancestor chain ends in a cycle,
    every column except ``node`` is null.

    Uses pointer jumping. Before iteration k, an active node points to its ancestor 2^k levels up
    and has summed the nodes fewer than 2^k levels below it. The iteration adds its sums to that
    ancestor, then copies the ancestor's pointer. Once an iteration resolves no more nodes to their
    root, all remaining active nodes lead to cycles.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("known")
    )
    initial_nodes = salted_join(nodes, parent_lookup, ["parent"], "left").select(
        "node",
        F.when(F.col("known"), F.col("parent")).otherwise(F.col("node")).alias("up"),
        F.isnotnull("known").cast("long").alias("depth"),
        F.isnotnull("known").alias("climbing"),
        *sum_cols,
    )
    checkpointer = IterationCheckpointer(nodes.sparkSession, "tree")
    state = checkpointer.advance(initial_nodes, F.col("climbing"))
    prev_active_count = None
    while state.unfinished not in (0, prev_active_count):
        prev_active_count = state.unfinished
        state = checkpointer.advance(_double_reach(state, sum_cols), F.col("climbing"))

    results = {"root": F.col("up"), "depth": F.col("depth").cast("int")}
    results.update({name: F.col(name) for name in sum_cols})
    return state.rows.select(
        "node",
        *[
            F.when(~F.col("climbing"), value).alias(name)
            for name, value in results.items()
        ],
    )


def _double_reach(state: IterationState, sum_cols: Sequence[str]) -> DataFrame:
    active_nodes = state.rows.where("climbing")
    ancestors = state.rows.selectExpr(
        "struct(up, depth, climbing) AS above", "node AS up"
    )
    updated_nodes = salted_join(
        active_nodes, ancestors, ["up"], row_count=state.unfinished
    ).select(
        "node",
        "above.up",
        (F.col("depth") + F.col("above.depth")).alias("depth"),
        "above.climbing",
        *sum_cols,
    )
    propagated_sums = active_nodes.select(F.col("up").alias("node"), *sum_cols)
    return (
        updated_nodes.unionByName(state.rows.where("NOT climbing"))
        .unionByName(propagated_sums, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[F.max(name).alias(name) for name in ("up", "depth", "climbing")],
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
