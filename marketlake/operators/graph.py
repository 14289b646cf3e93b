"""Iterative graph operators expressed as joins and aggregations.

``connected_components`` labels the nodes of a bipartite graph (nodes on one
side, shared keys on the other) with the smallest node id reachable through
keys. Each round is two aggregations - min label per key, then min label per
node - both of which combine map-side, so a key shared by a large share of
the nodes does not become one oversized task - followed by a shortcut join
(a node takes its label's label). Rounds repeat until no label changes.
Lineage is cut after every round with a reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes one round, not
the whole loop.

``walk_to_root`` follows parent pointers with pointer doubling (each round
doubles the distance covered), so a chain of length L needs about log2(L)
rounds of one join each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint_dir

BROADCAST_LABELS = 100_000  # rows of two ids that may be sent to every task


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """``nodes(node_col)``, ``edges(node_col, key_col)`` -> ``(node_col, group_id)``."""
    checkpoint_dir(nodes.sparkSession)
    e = edges.select(node_col, key_col).distinct().checkpoint()
    labels = nodes.select(node_col).distinct().withColumn("group_id", F.col(node_col)).checkpoint()
    # Spark judges tables by the files they come from, and would broadcast those of a large graph in every round
    large = labels.count() > BROADCAST_LABELS
    merged = lambda df: df.hint("merge") if large else df
    while True:
        key_min = e.join(merged(labels), node_col).groupBy(key_col).agg(F.min("group_id").alias("_m"))
        node_min = e.join(merged(key_min), key_col).groupBy(node_col).agg(F.min("_m").alias("_m"))
        step = (labels.join(merged(node_min), node_col, "left")
                .select(node_col, F.col("group_id").alias("_old"), F.least("group_id", F.coalesce("_m", "group_id")).alias("group_id"))
                .checkpoint())
        # shortcut: a label is itself a node of the same component, so a node may take its
        # label's label; chains then shrink geometrically instead of by one key per round.
        # Only labels that have a smaller one take part: soon few, which are then sent to every
        # task, so that no task receives all members of a large component
        used = step.select(F.col("group_id").alias(node_col)).distinct()
        hop = (step.where(F.col("group_id") != F.col(node_col)).join(merged(used), node_col, "left_semi")
               .select(F.col(node_col).alias("group_id"), F.col("group_id").alias("_hop")).checkpoint())
        n, new = hop.count(), step
        if n:
            new = (step.join(F.broadcast(hop) if n <= BROADCAST_LABELS else hop.hint("merge"), "group_id", "left")
                   .select(node_col, "_old", F.coalesce("_hop", "group_id").alias("group_id"))
                   .checkpoint())
        labels = new.select(node_col, "group_id")
        if new.where(F.col("group_id") != F.col("_old")).limit(1).count() == 0:
            return labels


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, name_col: str,
                 sep: str = " > ") -> DataFrame:
    """Resolves every node to the top of its parent chain.

    Returns ``(id_col, root_id, depth, name_path, broken)``. A chain ends at a
    node whose parent is null (a root) or names a missing node (``broken``);
    ``name_path`` lists names from the root down. Nodes whose chain never
    ends (on or leading into a cycle) get null root, depth and path and
    ``broken = true``.
    """
    checkpoint_dir(nodes.sparkSession)
    n = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                     F.col(name_col).alias("name"))
    ids = n.select(F.col("id").alias("parent"), F.lit(True).alias("_exists"))
    # state: top = farthest node reached; nxt = parent of top (null: stop); depth = steps taken
    state = (n.join(ids, "parent", "left")
             .select("id", F.col("id").alias("top"), F.lit(0).alias("depth"),
                     F.col("name").alias("path"),
                     F.when(F.col("_exists"), F.col("parent")).alias("nxt"),
                     (F.col("parent").isNotNull() & F.col("_exists").isNull()).alias("broken"))
             .checkpoint())
    total = state.count()
    steps = 0
    while True:
        pending = state.where(F.col("nxt").isNotNull()).limit(1).count()
        if pending == 0 or steps > total:
            break
        other = state.select(F.col("id").alias("nxt"), F.col("top").alias("o_top"),
                             F.col("depth").alias("o_depth"), F.col("path").alias("o_path"),
                             F.col("nxt").alias("o_nxt"), F.col("broken").alias("o_broken"))
        j = state.join(other, "nxt", "left")
        jump = F.col("nxt").isNotNull()
        state = j.select(
            "id",
            F.when(jump, F.col("o_top")).otherwise(F.col("top")).alias("top"),
            F.when(jump, F.col("depth") + 1 + F.col("o_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(jump, F.concat_ws(sep, F.col("o_path"), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(jump, F.col("o_nxt")).alias("nxt"),
            F.when(jump, F.col("o_broken")).otherwise(F.col("broken")).alias("broken"),
        ).checkpoint()
        steps = steps * 2 + 1
    unfinished = F.col("nxt").isNotNull() | (F.col("depth") > F.lit(total))
    return state.select(
        F.col("id").alias(id_col),
        F.when(~unfinished, F.col("top")).alias("root_id"),
        F.when(~unfinished, F.col("depth")).cast("int").alias("depth"),
        F.when(~unfinished, F.col("path")).alias("name_path"),
        (unfinished | F.col("broken")).alias("broken"))
