"""Connected components by contraction: each round replaces nodes by their smallest neighbour, and edges shrink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.llm.frames import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b: long): ``node`` and ``component``, the smallest node that links lead to."""
    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).withColumn("to", F.least("node", "to"))
        near = stored(near, "parents")
        # two steps at once: a node's parent may itself have one
        further = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        parents = stored(near.join(further, "to").select("node", F.col("next").alias("to")), "parents")
        rounds.append(parents)
        for end in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    label = rounds[-1].withColumnRenamed("to", "component")
    for parents in reversed(rounds[:-1]):
        label = parents.join(label.withColumnRenamed("node", "to"), "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return stored(label, "components")
