"""Stationary scores over the feature-to-feature navigation graph.

score(b) = (1 - d)/F + d * (sum_a score(a) * w(a->b) / W(a) + sum_{a: W(a)=0} score(a) / F)

with damping d, F features and W(a) the outgoing weight of a.  Features with
no outgoing edge spread their score evenly, so the scores stay a probability
vector.  The power iteration runs as Spark joins of the score table with the
edge table; every few steps the scores are checkpointed to cut the lineage
and the largest change is measured to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.session import checkpoint_dir


def stationary_scores(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    check_every: int = 10,
    max_iterations: int = 1000,
) -> DataFrame:
    """(feature_id, score) for ``nodes`` (feature_id) and ``edges`` (src, dst, weight).

    One link table drives each step: real edges with their transition
    probability, a zero-probability self link per node (so every node shows
    up in the step's aggregate) and, for nodes without outgoing edges, a link
    to a null destination that collects the score they spread evenly.  Each
    step reads the previous scores once, so the plan grows linearly until the
    next checkpoint.  Raises RuntimeError when the scores have not settled to
    within ``tolerance`` after ``max_iterations`` steps.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    nodes = nodes.select("feature_id").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("feature_id", F.lit(None).cast("double").alias("score"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    real = edges.join(out, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")
    )
    selfs = nodes.select(F.col("feature_id").alias("src"), F.col("feature_id").alias("dst"), F.lit(0.0).alias("p"))
    leaks = nodes.join(out, nodes.feature_id == out.src, "left_anti").select(
        F.col("feature_id").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0 / n).alias("p")
    )
    links = real.unionByName(selfs).unionByName(leaks).checkpoint(eager=True)
    everyone = Window.partitionBy()
    scores = nodes.select("feature_id", F.lit(1.0 / n).alias("score"))
    for step in range(1, max_iterations + 1):
        inflow = (
            scores.join(links, scores.feature_id == links.src)
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        leaked = F.sum(F.when(F.col("dst").isNull(), F.col("inflow"))).over(everyone)
        new_scores = (
            inflow.withColumn("leaked", F.coalesce(leaked, F.lit(0.0)))
            .where(F.col("dst").isNotNull())
            .select(
                F.col("dst").alias("feature_id"),
                (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("inflow") + F.col("leaked"))).alias(
                    "score"
                ),
            )
        )
        if step % check_every == 0:
            new_scores = new_scores.checkpoint(eager=True)
            change = (
                new_scores.alias("a")
                .join(scores.alias("b"), "feature_id")
                .agg(F.max(F.abs(F.col("a.score") - F.col("b.score"))))
                .first()[0]
            )
            scores = new_scores
            if change is not None and change < tolerance:
                return scores
        else:
            scores = new_scores
    raise RuntimeError(f"scores still change by {tolerance} or more after {max_iterations} iterations")


def feature_transition_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Features scored by how sessions navigate between them."""
    from featurepulse.operators.sessions import feature_transitions

    nodes = events.where(F.col("feature_id").isNotNull()).select("feature_id")
    edges = feature_transitions(events)
    return stationary_scores(nodes, edges, damping)
