"""Headline summaries of daily metric tables and of raw events.

Day-level values (dau, mau) repeat on every feature row of a day, so they are
first collapsed to one value per date with ``max``; averaging feature rows
would over-weight days with many features.  Every summary has a fixed schema
with zero counts and nulls on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.functions.numbers import usable_latency
from featurepulse.functions.time import utc_date


def metrics_totals(metrics: DataFrame) -> DataFrame:
    """Distinct days, total events and distinct features over all metric rows."""
    return metrics.agg(
        F.count_distinct("date").alias("days"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count_distinct("feature_id").alias("features"),
    )


def _per_day(metrics: DataFrame, column: str) -> DataFrame:
    return metrics.groupBy("date").agg(F.max(column).alias(column))


def dau_summary(metrics: DataFrame) -> DataFrame:
    """Mean and maximum of the per-date largest dau."""
    return _per_day(metrics, "dau").agg(
        F.avg("dau").cast("double").alias("mean_dau"), F.max("dau").cast("bigint").alias("max_dau")
    )


def mau_column_of(metrics: DataFrame) -> str | None:
    """The first column whose name starts with 'mau_'."""
    return next((c for c in metrics.columns if c.startswith("mau_")), None)


def latest_mau(metrics: DataFrame) -> DataFrame:
    """(mau_column, latest_mau): the largest rolling count on the latest date."""
    col = mau_column_of(metrics)
    if col is None:
        return metrics.agg(
            F.lit(None).cast("string").alias("mau_column"), F.lit(None).cast("bigint").alias("latest_mau")
        )
    per_day = _per_day(metrics, col)
    return per_day.agg(
        F.lit(col).alias("mau_column"),
        F.max_by(F.col(col), F.col("date")).cast("bigint").alias("latest_mau"),
    )


def mean_latency_percentiles(metrics: DataFrame) -> DataFrame:
    """Unweighted means of the p50 and p95 columns over rows where they are usable."""
    return metrics.agg(
        F.avg(usable_latency("p50")).alias("mean_p50"),
        F.avg(usable_latency("p95")).alias("mean_p95"),
    )


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """One summary row of a daily metric table.

    Columns: days, total_events, features, mean_dau, max_dau, mau_column,
    latest_mau, mean_p50, mean_p95.  A window over each date's rows attaches
    the date's largest dau and mau to its first row, so a single global
    aggregate computes the row-level and the day-level figures together.
    """
    col = mau_column_of(metrics)
    mau = F.col(col) if col else F.lit(None).cast("bigint")
    day = Window.partitionBy("date")
    first_of_day = F.row_number().over(day.orderBy(F.lit(1))) == 1
    marked = metrics.select(
        "date",
        "feature_id",
        "events",
        usable_latency("p50").alias("p50"),
        usable_latency("p95").alias("p95"),
        F.when(first_of_day, F.max("dau").over(day)).alias("day_dau"),
        F.when(first_of_day, F.max(mau).over(day)).alias("day_mau"),
        F.when(first_of_day, F.col("date")).alias("day_key"),
    )
    return marked.agg(
        F.count_distinct("date").alias("days"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count_distinct("feature_id").alias("features"),
        F.avg("day_dau").cast("double").alias("mean_dau"),
        F.max("day_dau").cast("bigint").alias("max_dau"),
        F.lit(col).cast("string").alias("mau_column"),
        F.max_by("day_mau", "day_key").cast("bigint").alias("latest_mau"),
        F.avg("p50").alias("mean_p50"),
        F.avg("p95").alias("mean_p95"),
    )


def raw_summary(events: DataFrame) -> DataFrame:
    """Days with a timestamp, rows, distinct users and distinct features of raw events."""
    return events.agg(
        F.count_distinct(utc_date(F.col("timestamp"))).alias("days"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("feature_id").alias("features"),
    )
