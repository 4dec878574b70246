"""Connected components by iterative graph contraction."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize


def build_star_edges(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``node_col`` values that share the same ``keys``.

    Each node connects only to its group's minimum, so n nodes need n - 1 edges, not all pairs.
    """
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("last"))
        .filter(col("a") != col("last"))
    )
    edges = join_summary(df, hubs, keys).select("a", col(node_col).alias("b"))
    return edges.filter(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its component's minimum node (``root``) and ``size``.

    Each iteration merges every node into a nearby leader and drops the resulting self-loops, until
    no edges remain. The materialized graph shrinks geometrically, so even long chains converge in
    a logarithmic number of iterations, and no task has to hold an entire component.
    """
    edges = materialize(_deduplicate_edges(edges), "links")
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(
            materialize(_assign_leaders(edges, iteration), "leaders")
        )
        edges = materialize(
            _deduplicate_edges(_contract_edges(edges, leader_mappings[-1])), "links"
        )
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))

    components = labels.groupBy("leader").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    return join_summary(labels, components, ["leader"]).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a ``leader``: the node within two hops with the lowest per-iteration hash.

    Two hops collapse any star in one iteration, and the pseudo-random order makes even a sorted
    chain contract quickly.
    """

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(iteration)).alias("luck"),
            col(node_col).alias("name"),
        )

    symmetric_edges = stack(lit(2), col("a"), col("b"), col("b"), col("a"))
    neighbours = edges.select(symmetric_edges.alias("node", "neighbour"))
    one_hop_min = least(F.min(sort_key("node")), sort_key("neighbour")).alias("nearby")
    candidates = join_summary(
        neighbours, neighbours.groupBy("neighbour").agg(one_hop_min), ["neighbour"]
    )
    return candidates.groupBy("node").agg(F.min("nearby")["name"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.select(other_endpoint, col("leader").alias(endpoint))
    return edges
