"""Daily metrics per (UTC day, feature_id).

Columns, in order: date, feature_id, events, p50, p95, dau, mau_{N}d.

- events counts every row of the day and feature, repeats and rows without
  latency or user included; rows without a feature get no row of their own.
- p50 / p95 are exact interpolated percentiles of the usable latencies
  (neither null nor NaN), null when there are none or when the input has no
  latency column.
- dau and mau_{N}d are day-level values over *all* features (rows without a
  feature included), repeated on each feature row of the day: dau is 0 and
  mau null on a day whose rows all lack a user.

Plan: rows are pre-counted per (date, feature_id, usable latency) with a
map-side partial count; ranking those counted values per (date, feature_id)
gives the event count and both exact percentiles in one pass that can spill,
so a hot feature-day never needs its values in memory.  The users side is the
interval sweep of :mod:`featurepulse.operators.activity` over distinct
(user, day) pairs.  The two meet in a join on date whose right side has one
row per observed day; adaptive execution measures it at run time and
broadcasts it when small.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepulse.functions.time import utc_date
from featurepulse.operators.activity import daily_and_rolling_users
from featurepulse.operators.latency import daily_value_counts, ranked_percentiles

METRIC_COLUMNS = ["date", "feature_id", "events", "p50", "p95", "dau"]


def require_parsed_timestamps(events: DataFrame) -> None:
    """Fail when any event time is null; metrics would silently lose those rows."""
    if not events.where(F.col("timestamp").isNull()).select("timestamp").isEmpty():
        raise ValueError("Some timestamps could not be parsed.")


def feature_day_stats(events: DataFrame) -> DataFrame:
    """(date, feature_id, events, p50, p95) from one pre-count and one ranking pass."""
    if "latency_ms" in events.columns:
        counts = daily_value_counts(events)
        qs = {"p50": 0.5, "p95": 0.95}
        return ranked_percentiles(counts, ["date", "feature_id"], qs, rows="events").select(
            "date", "feature_id", "events", "p50", "p95"
        )
    dated = events.where(F.col("feature_id").isNotNull()).withColumn(
        "date", utc_date(F.col("timestamp"))
    )
    return dated.groupBy("date", "feature_id").agg(F.count(F.lit(1)).alias("events")).select(
        "date",
        "feature_id",
        "events",
        F.lit(None).cast("double").alias("p50"),
        F.lit(None).cast("double").alias("p95"),
    )


def with_users(stats: DataFrame, users: DataFrame, window_days: int) -> DataFrame:
    """``stats`` per (date, feature_id) with the day-level users of ``users``."""
    mau = f"mau_{window_days}d"
    return stats.join(users, "date", "left").select(
        "date",
        "feature_id",
        "events",
        "p50",
        "p95",
        F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
        F.col(mau).cast("bigint").alias(mau),
    )


def daily_metrics(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily metrics of raw events (see the module docstring)."""
    return with_users(feature_day_stats(events), daily_and_rolling_users(events, window_days), window_days)


def metric_schema(window_days: int = 30) -> str:
    """Columns of stored daily metrics, as DDL."""
    return f"date date, feature_id string, events long, p50 double, p95 double, dau long, mau_{window_days}d long"


def restated_days(changed: list[date], window_days: int = 30) -> list[date]:
    """Days whose metrics depend on events of the days ``changed``."""
    return sorted({d + timedelta(i) for d in changed for i in range(window_days)})


def restated_metrics(events: DataFrame, stored: DataFrame, changed: list[date], window_days: int = 30) -> DataFrame:
    """Metrics of the days that differ once the events of the days ``changed`` have.

    ``events`` are all events as they are now, with a ``date`` column; ``stored``
    are the metrics from before.  Only rolling users depend on earlier days, so
    the changed days are computed anew, and the ``window_days`` - 1 days after
    each keep their counts and percentiles and get new rolling users.  Where the
    table is stored by day, only the days needed are read.
    """
    affected = set(restated_days(changed, window_days))
    counted = {d - timedelta(i) for d in affected for i in range(window_days)}
    users = daily_and_rolling_users(events.where(F.col("date").isin(list(counted))), window_days)
    fresh = feature_day_stats(events.where(F.col("date").isin(changed)).drop("date"))
    later = stored.where(F.col("date").isin(list(affected - set(changed)))).select(*fresh.columns)
    return with_users(fresh.unionByName(later), users, window_days)


def metrics_without_latency(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily metrics of events that carry no latency column: null double percentiles."""
    return daily_metrics(events.drop("latency_ms"), window_days)


def metrics_for_dates(
    events: DataFrame, first: str, last: str, window_days: int = 30
) -> DataFrame:
    """Daily metrics restricted to dates in [first, last].

    Rolling users on the first days still count activity up to ``window_days``
    earlier, so events are pruned to [first - (N - 1), last] before anything
    is computed.  The pruning compares instants, so it reaches the scan.
    """

    def midnight(day: date) -> Column:
        return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")

    since = midnight(date.fromisoformat(first) - timedelta(days=window_days - 1))
    until = midnight(date.fromisoformat(last) + timedelta(days=1))
    scoped = events.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))
    metrics = daily_metrics(scoped, window_days)
    return metrics.where(F.col("date") >= F.to_date(F.lit(first)))
