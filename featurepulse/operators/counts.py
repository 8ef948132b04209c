"""Event counts per day, hour, feature and action, and feature rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.functions.time import utc_date, utc_hour


def daily_feature_events(events: DataFrame) -> DataFrame:
    """Rows per (UTC date, feature), repeats and rows without latency or user included."""
    return (
        events.where(F.col("feature_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("date"), "feature_id")
        .groupBy("date", "feature_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def hourly_feature_events(events: DataFrame) -> DataFrame:
    """Rows per (UTC hour, feature)."""
    return (
        events.where(F.col("feature_id").isNotNull())
        .select(utc_hour(F.col("timestamp")).alias("hour"), "feature_id")
        .groupBy("hour", "feature_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def event_mix_by_feature(events: DataFrame) -> DataFrame:
    """Rows per (feature, action name); a null action is its own group."""
    return (
        events.where(F.col("feature_id").isNotNull())
        .groupBy("feature_id", "event")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def feature_usage_from_events(events: DataFrame) -> DataFrame:
    """Total rows per non-null feature over the whole event table."""
    return (
        events.where(F.col("feature_id").isNotNull())
        .groupBy("feature_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def feature_usage_from_metrics(metrics: DataFrame) -> DataFrame:
    """Total events per feature from daily metric rows, every row counted as stored."""
    return (
        metrics.where(F.col("feature_id").isNotNull())
        .groupBy("feature_id")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )


def rank_features(usage: DataFrame) -> DataFrame:
    """(position, feature_id, events): most used first, ties by feature_id.

    The input is already aggregated to one row per feature, so numbering it
    in a single ordered window is cheap; unbounded tables use
    :func:`featurepulse.operators.ordering.with_position` instead.
    """
    order = Window.orderBy(F.col("events").desc(), F.col("feature_id").asc())
    return usage.select(
        F.row_number().over(order).cast("bigint").alias("position"), "feature_id", "events"
    )


def feature_ranking(events: DataFrame) -> DataFrame:
    """Features ranked by row count; the data behind the usage bar chart."""
    return rank_features(feature_usage_from_events(events))


def top_users_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most rows, ranked 1..k (ties by user_id).

    Counting is a partial aggregate, so a hot account costs one row per map
    task; the top-k is Spark's distributed take-ordered.
    """
    counts = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "user_id", "events")


def feature_adoption(events: DataFrame) -> DataFrame:
    """Reach and lifetime of each feature: users, rows, first and last UTC day."""
    day = utc_date(F.col("timestamp"))
    return (
        events.where(F.col("feature_id").isNotNull())
        .select("feature_id", "user_id", day.alias("date"))
        .groupBy("feature_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
