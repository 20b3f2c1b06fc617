"""Iterative graph jobs over DataFrames: reachability with depths and
connected components.

Both run a fixed-point loop of joins. Each round is one shuffle join plus an
aggregation; the loop ends when a round adds nothing. The state of every
round is checkpointed to the shared checkpoint folder, so lineage stays one
round long and a lost executor recomputes at most the current round. Only a
row count per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def reachability(edges: DataFrame, group: str = "grp") -> DataFrame:
    """All (group, node, ancestor, depth) reachable in one or more steps.

    ``edges`` has columns (group, src, dst): ``src`` depends on ``dst``.
    Depth is the fewest steps. Breadth-first rounds only extend the newest
    frontier, and pairs already known are dropped, so cycles end at revisits
    and every pair is found at its smallest depth. A node is never its own
    ancestor.
    """
    e = edges.select(F.col(group).alias("g"), "src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    e = cut_lineage(e)
    known = cut_lineage(e.select("g", F.col("src").alias("node"), F.col("dst").alias("anc"),
                                 F.lit(1).alias("depth")))
    frontier = known
    while True:
        step = (frontier.alias("f").join(e.alias("e"), (F.col("f.g") == F.col("e.g")) & (F.col("f.anc") == F.col("e.src")))
                .select(F.col("f.g").alias("g"), F.col("f.node").alias("node"), F.col("e.dst").alias("anc"),
                        (F.col("f.depth") + 1).alias("depth"))
                .filter(F.col("node") != F.col("anc")))
        new = (step.join(known, ["g", "node", "anc"], "left_anti")
               .groupBy("g", "node", "anc").agg(F.min("depth").alias("depth")))
        new = cut_lineage(new)
        if new.isEmpty():
            break
        known = cut_lineage(known.unionByName(new))
        frontier = new
    return known.withColumnRenamed("g", group)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge, component = smallest node label.

    ``edges`` has columns (a, b), read as undirected. Labels propagate by
    taking the minimum over neighbours each round until no label changes. As a
    label is itself a node, each node then takes over its label's own label,
    which doubles the way that labels go per round: long chains need few rounds.
    """
    e = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    e = cut_lineage(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))
                         .withColumnRenamed("a", "node"))
    while True:
        pushed = (e.join(labels.withColumnRenamed("node", "a"), "a")
                  .select(F.col("b").alias("node"), "label"))
        updated = (labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label")))
        updated = cut_lineage(updated)
        ahead = updated.select(F.col("node").alias("label"), F.col("label").alias("next"))
        updated = cut_lineage(updated.join(ahead, "label").select("node", F.col("next").alias("label")))
        changed = (updated.alias("n").join(labels.alias("o"), "node")
                   .filter(F.col("n.label") < F.col("o.label")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
