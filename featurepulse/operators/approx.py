"""Opt-in approximate answers with bounded error, and sampling.

These trade exactness for bounded memory per group: HyperLogLog sketches for
distinct users, a frequent-items summary for heavy hitters, a Bernoulli row
sample for usage totals.  The exact operators remain the default.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.functions.time import utc_date

# Relative standard deviation of approx_count_distinct; 5% error is 5 sigma.
DISTINCT_RSD = 0.01
# log2 of the HLL register count for mergeable sketches (about 0.8% error).
SKETCH_LG_K = 14


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(date, dau_estimate) per UTC day with a non-null user."""
    return (
        events.where(F.col("user_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("date"), "user_id")
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("dau_estimate"))
    )


def approx_rolling_active_users(events: DataFrame, window_days: int = 30) -> DataFrame:
    """(date, mau_estimate): per-day HLL sketches unioned over the trailing window.

    One sketch per day (a few kilobytes), then a range window over days merges
    the last ``window_days`` sketches; the window holds one row per day.
    """
    daily = (
        events.where(F.col("user_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("date"), "user_id")
        .groupBy("date")
        .agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))
    )
    trailing = Window.orderBy(F.unix_date("date")).rangeBetween(-(window_days - 1), 0)
    merged = daily.withColumn("merged", F.hll_union_agg("sketch").over(trailing))
    return merged.select("date", F.hll_sketch_estimate("merged").alias("mau_estimate"))


def approx_feature_distinct_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(feature_id, users_estimate) over the whole period."""
    return (
        events.where(F.col("feature_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("feature_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
    )


def sampled_feature_usage(events: DataFrame, seed: int = 17, fraction: float = 0.01) -> DataFrame:
    """(feature_id, events_estimate) from a Bernoulli sample of rows, scaled up.

    ``events`` is read straight from files: a row is kept by a hash of the
    seed, its file and its place in it, so a seed gives the same sample however
    the files are split into tasks, and exact copies are drawn independently.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    kept = events.where(F.col("feature_id").isNotNull() & (draw < round(fraction * 1_000_000)))
    return kept.groupBy("feature_id").agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("bigint").alias("events_estimate")
    )


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of all rows with a user, with estimated counts.

    One pass over the events: a frequent-items sketch with a fixed number of
    counters, whose error is far below a tenth of ``share``, next to the total.
    Users down to three quarters of the share may be listed too.
    """
    most = math.ceil(2 / share)
    found = events.agg(F.expr(f"approx_top_k(user_id, {most}, {100 * most})").alias("top"), F.count("user_id").alias("total"))
    return (
        found.select("total", F.explode("top").alias("user"))
        .where(F.col("user.item").isNotNull() & (F.col("user.count") >= 0.75 * share * F.col("total")))
        .select(F.col("user.item").alias("user_id"), F.col("user.count").alias("events_estimate"))
    )
