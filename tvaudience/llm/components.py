"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvaudience.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links``; ``component`` is its smallest reachable node.

    ``links`` has two columns of node ids; direction, repeats and self-links do
    not matter.  Each round hooks every node to its smallest neighbour, follows
    the hooks to their roots and contracts the graph to those roots, so at
    least half of the nodes vanish per round.  Rounds are written to the shared
    folder: a lost executor costs a re-read, and the driver only sees counts.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.toDF("a", "b").where("a <> b").distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        hooks = materialize(spark, hooks.select("node", F.least("node", "b").alias("root")), "hooks")
        moved = True
        while moved:
            up = hooks.select(F.col("node").alias("root"), F.col("root").alias("above"))
            jumped = hooks.join(up, "root").select("node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved"))
            jumped = materialize(spark, jumped, "hooks")
            moved = not jumped.where("moved").isEmpty()
            hooks = jumped.select("node", "root")
        if found is None:
            found = hooks.toDF("node", "component")
        else:
            onward = hooks.toDF("component", "root")
            found = found.join(onward, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
            found = materialize(spark, found, "components")
        at = lambda side: hooks.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        contracted = edges.join(at("a"), "a").join(at("b"), "b").where("root_a <> root_b")
        edges = materialize(spark, contracted.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if found is None:
        return edges.toDF("node", "component")
    return found
