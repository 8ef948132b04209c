"""How releases and features are used, by app version and platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepulse.functions.time import utc_date


def release_error_rates(events: DataFrame) -> DataFrame:
    """(date, app_version, users, error_users, error_free_share) per UTC day and version.

    A user who meets any ``error`` event with a version on a day is an error
    user of that version and day.  A missing version is a group of its own, and
    rows without a user count nowhere.
    """
    # One row per user first: the partial maximum collapses an account that sends most rows.
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(utc_date("timestamp").alias("date"), "app_version", "user_id")
        .agg(F.max(F.when(F.col("event") == "error", 1).otherwise(0)).alias("met_error"))
    )
    counted = per_user.groupBy("date", "app_version").agg(
        F.count(F.lit(1)).alias("users"), F.sum("met_error").cast("bigint").alias("error_users")
    )
    return counted.withColumn("error_free_share", 1 - F.col("error_users") / F.col("users"))


def usage_cube(events: DataFrame) -> DataFrame:
    """Events and exact distinct users by platform, app version and feature, with every subtotal.

    ``all_platforms``, ``all_versions`` and ``all_features`` tell a totalled
    column from one whose value is missing.  Rows without a feature count only
    where features are totalled.
    """
    levels = ["platform", "app_version", "feature_id"]
    totals = ["all_platforms", "all_versions", "all_features"]
    # All combinations of one user meet in one task: there they are repeated once per level and made distinct,
    # so that only counts are shuffled afterwards.
    per_user = events.groupBy(*levels, "user_id").agg(F.count(F.lit(1)).alias("n")).repartition("user_id")
    level = F.explode(F.array(*[F.struct(*[F.lit(bool(i >> k & 1)).alias(t) for k, t in enumerate(totals)]) for i in range(8)]))
    repeated = per_user.withColumn("level", level).select(
        "user_id", "n", "level.*", *[F.when(~F.col(f"level.{t}"), F.col(c)).alias(c) for c, t in zip(levels, totals)]
    )
    return (
        repeated.where(F.col("all_features") | F.col("feature_id").isNotNull())
        .groupBy("user_id", *totals, *levels)
        .agg(F.sum("n").alias("n"))
        .groupBy(*totals, *levels)
        .agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))
    )
