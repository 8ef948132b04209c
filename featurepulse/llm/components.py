"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every end of an edge ``a``-``b``.

    In every round each node moves to its neighbour with the smallest random
    priority, drawn anew, and edges inside one node vanish.  The number of nodes
    with edges falls by a constant factor per round, also on long chains.
    """
    left = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not left.isEmpty():
        turn += 1

        def ranked(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))

        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.groupBy("a").agg(F.least(F.min(ranked("b")), F.first(ranked("a")))["node"].alias("to"))
        moved = staged(moved.withColumnRenamed("a", "from"), "moves")
        labels = staged(
            labels.join(moved, F.col("label") == F.col("from"), "left").select("node", F.coalesce("to", "label").alias("label")),
            "labels",
        )
        ends = left.join(moved, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        ends = ends.join(moved, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        left = staged(ends.where("a <> b").distinct(), "edges")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
