"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links (a, b).

    In each round every node joins the neighbour, or stays itself, that comes first in the round's order,
    and the links between the joined nodes go on to the next round.  The order is that of the nodes
    in every other round, which joins all nodes that are linked to the smallest of their group at once,
    whatever their number.  Else it is that of hashes which change by round, so the
    graph shrinks by a constant factor even where it is one long chain.  A round is a few joins
    and aggregates; its result is checkpointed, so a lost executor costs no earlier round.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").distinct().checkpoint()
    joined, turn = None, 0
    while joined is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nodes = both.unionByName(both.select("a", F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64(F.lit(turn), "b"), "b"))["b"] if turn % 2 else F.min("b")
        step = nodes.groupBy("a").agg(first.alias("to")).checkpoint()
        if joined is None:
            joined = step.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            joined = joined.join(step, F.col("component") == F.col("a"), "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        joined = joined.checkpoint()
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = (links.join(step, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        turn += 1
    smallest = joined.groupBy("component").agg(F.min("node").alias("smallest"))
    return joined.join(smallest, "component").select("node", F.col("smallest").alias("component"))
