"""Graph operators on DataFrames of edges, iterated as Spark jobs.

Both operators finish in a number of rounds that grows with the logarithm (root chasing) or the diameter
(components) of the graph, never with its size, and each round is a join and an aggregation. Edges and
state are staged as Parquet tables in the shared checkpoint folder, so the plan does not grow with the rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.sinks.staging import stage

CHECKPOINT_EVERY = 3


def chase_roots(parents: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow parent pointers to the root of every node that has a parent.

    `parents` holds one row per node with its parent (any comparable id type). Pointer doubling halves the
    remaining distance each round. Returns `node, root, depth, cycle`: root is the first ancestor without a
    parent and depth the number of edges to it; a chain that revisits a node never ends, so its root and depth
    are null and cycle is true.
    """
    edges = stage(parents.select(F.col(node).alias("node"), F.col(parent).alias("ptr")), "graph-edges")
    has_parent = edges.select(F.col("node").alias("ptr"), F.lit(False).alias("done"))
    state = (edges.join(has_parent, "ptr", "left")
             .select("node", "ptr", F.lit(1).cast("bigint").alias("depth"), F.coalesce("done", F.lit(True)).alias("done")))
    n = edges.count()
    rounds = max(1, math.ceil(math.log2(max(n, 1))) + 1)
    for i in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("depth").alias("_depth"),
                           F.col("done").alias("_done"))
        state = (state.join(hop, "ptr", "left")
                 .select("node",
                         F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_ptr")).alias("ptr"),
                         F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("_depth"))
                         .alias("depth"),
                         F.when(F.col("done"), F.lit(True)).otherwise(F.col("_done")).alias("done")))
        if (i + 1) % CHECKPOINT_EVERY == 0:
            state = stage(state, "graph-roots")
    return state.select(F.col("node").alias(node),
                        F.when(F.col("done"), F.col("ptr")).alias("root"),
                        F.when(F.col("done"), F.col("depth")).alias("depth"),
                        (~F.col("done")).alias("cycle"))


def ancestors(edges: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """All `(node, ancestor)` pairs where the ancestor is reached from the node in one or more steps to a parent.

    A node may have several parents, and a parent need not be a node of its own. Each round joins the paths found so far
    with each other, so the rounds grow with the logarithm of the longest path. A cycle ends when it adds no new pair; its
    nodes are their own ancestors. Rows with a null lead nowhere.
    """
    known = edges.select(F.col(node).alias("node"), F.col(parent).alias("ancestor")).dropna().distinct()
    known = stage(known, "ancestors")
    size = known.count()
    while True:
        longer = known.join(known.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("_next")), "ancestor")
        known = stage(known.unionByName(longer.select("node", F.col("_next").alias("ancestor"))).distinct(), "ancestors")
        before, size = size, known.count()
        if size == before:
            return known.select(F.col("node").alias(node), "ancestor")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """`(node, component)` for every node on an edge; component is the smallest node id of its component.

    Rounds of min-label propagation over both edge directions, each followed by a shortcut that replaces a
    label by the label of that label, until no label changes.
    """
    # Both directions of an edge come from one pass, so that the plan of the edges runs once.
    ends = F.array(F.struct(F.col(src).alias("a"), F.col(dst).alias("b")), F.struct(F.col(dst).alias("a"), F.col(src).alias("b")))
    both = edges.select(F.inline(ends)).distinct()
    both = stage(both, "graph-edges")
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = stage(labels, "graph-labels")
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "a"), "a")
                  .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("_in")))
        updated = (labels.join(spread, "node", "left")
                   .select("node", F.least("label", F.coalesce("_in", "label")).alias("label")))
        shortcut = (updated.join(updated.select(F.col("node").alias("label"), F.col("label").alias("_ll")),
                                 "label", "left")
                    .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        shortcut = stage(shortcut, "graph-labels")
        changed = shortcut.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = shortcut
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
