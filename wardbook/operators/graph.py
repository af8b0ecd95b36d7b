"""Graph closures expressed as iterated joins and aggregates.

* ``connected_components`` groups nodes linked through shared tokens (a
  bipartite node-token graph) by min-label propagation with path shortcuts.
  Every round is two grouped minimums (partially aggregated map-side, so a
  token shared by a huge number of nodes is not a single-task hot spot) and
  one self-join; the label table is checkpointed each round to cut lineage.
* ``ancestor_closure`` lists every ancestor-descendant pair of a parent-link
  forest, with jumps twice as long in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import checkpoint_dir


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Label each node of a node-token graph with the smallest node of its component.

    ``edges`` has one row per (node, token) link; nodes must be orderable.
    Returns ``(node, component)``.  Rounds go on until no label changes, so
    chains of any length end in one component.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col(node).alias("n"), F.col(token).alias("t")).distinct().checkpoint(eager=True)
    labels = e.select("n").distinct().withColumn("lbl", F.col("n")).checkpoint(eager=True)
    changed = 1
    while changed:
        tok = e.join(labels, "n").groupBy("t").agg(F.min("lbl").alias("tl"))
        hooked = (e.join(tok, "t").groupBy("n").agg(F.min("tl").alias("nl"))
                  .join(labels, "n", "right")
                  .select("n", F.least(F.coalesce("nl", "lbl"), F.col("lbl")).alias("lbl")))
        parent = hooked.select(F.col("n").alias("p"), F.col("lbl").alias("pl"))
        jumped = (hooked.join(parent, hooked["lbl"] == parent["p"], "left")
                  .select("n", F.least("lbl", F.coalesce("pl", "lbl")).alias("lbl"))).checkpoint(eager=True)
        changed = (jumped.alias("a").join(labels.alias("b"), "n")
                   .where(F.col("a.lbl") != F.col("b.lbl")).limit(1).count())
        labels = jumped
    return labels.select(F.col("n").alias(node), F.col("lbl").alias("component"))


def ancestor_closure(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Every (ancestor, descendant, depth) pair of a parent-link forest.

    A parent missing from ``nodes`` ends a chain; a cycle stops where it
    returns to a node already on the chain, so each pair appears once with
    its smallest depth.  Each round doubles the depth that is covered: the pairs so far, and the same
    from where a jump as long as all of them leads.  Rounds stop when they find nothing new.
    """
    checkpoint_dir(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("id")).distinct()
    jumps = (nodes.select(F.col(node).alias("low"), F.col(parent).alias("high"))
             .join(ids.withColumnRenamed("id", "high"), "high", "left_semi").distinct().checkpoint())
    pairs, length = ids.select(F.col("id").alias("anc"), F.col("id").alias("desc"), F.lit(0).alias("depth")), 1
    while True:
        further = (pairs.join(jumps, F.col("anc") == F.col("low"))
                   .groupBy(F.col("high").alias("anc"), "desc").agg((F.min("depth") + length).alias("depth"))
                   .join(pairs, ["anc", "desc"], "left_anti").checkpoint())
        if further.isEmpty():
            break
        pairs = pairs.unionByName(further).checkpoint()
        onward = jumps.select(F.col("low").alias("high"), F.col("high").alias("end"))
        jumps, length = jumps.join(onward, "high").select("low", F.col("end").alias("high")).distinct().checkpoint(), 2 * length
    return pairs.select(F.col("anc").alias("ancestor_id"), F.col("desc").alias("descendant_id"),
                        F.col("depth").cast("int").alias("depth"))
