"""Compact daily tables that answer questions about any period without rereading events.

**Activity** holds each user once per day and feature.  Distinct users of a period
can't be added up from days, but they can from gaps: a user counts in a period if it
holds one of their active days, and exactly one of those is the first in the period.
So users are counted per pair of consecutive active days, and running sums over these
counts give all periods at once, however many users there are.

**Latency summaries** hold one quantile sketch per day, release and feature.  Sketches
merge, so weeks or any other groups come from them alone, with a bounded rank error.

Both are stored by UTC day; new events rewrite only their own days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurepulse.functions.numbers import usable_latency
from featurepulse.functions.time import utc_date, week_start
from featurepulse.sources import days

ACTIVITY = "date date, feature_id string, user_id string"
SUMMARIES = "date date, app_version string, feature_id string, sketch binary"
# A summary's rank error is below 0.3 % with this size, and groups of up to as many values are kept exactly.
SKETCH_SIZE = 1024


def activity(events: DataFrame) -> DataFrame:
    """Each user once per UTC day and feature; rows without a feature have a null one."""
    known = events.where(F.col("user_id").isNotNull())
    return known.select(utc_date("timestamp").alias("date"), "feature_id", "user_id").distinct()


def latency_summaries(events: DataFrame) -> DataFrame:
    """One quantile sketch of the usable latencies per UTC day, release and feature."""
    value = usable_latency("latency_ms")
    rows = events.where(F.col("feature_id").isNotNull() & value.isNotNull()).select(utc_date("timestamp").alias("date"), "app_version", "feature_id", value.alias("value"))
    return rows.groupBy("date", "app_version", "feature_id").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def store_days(spark: SparkSession, rows: DataFrame, path: str, changed: list[date] | None = None) -> None:
    """Write ``rows`` as the table at ``path``, or put them in place of its days ``changed``."""
    if changed is None:
        days.write_days(rows, path, "feature_id")
        return
    days.finish_swaps(spark, path)
    staged = days.write_days(rows.where(F.col("date").isin(changed)), days.hidden_sibling(spark, path, "staging"), "feature_id")
    days.swap_days(spark, [days.DayChange(path, staged, [days.day_folder(d) for d in changed])])


def users_by_period(stored: DataFrame) -> DataFrame:
    """(feature_id, from_date, to_date, users) for every pair of active days of each feature, and of all rows (null).

    ``stored`` is the activity table.  Work besides one sort per user grows with the number of periods only.
    """
    overall = stored.select(F.lit("").alias("key"), "date", "user_id").distinct()
    groups = overall.unionByName(stored.where(F.col("feature_id").isNotNull()).select(F.concat(F.lit("="), "feature_id").alias("key"), "date", "user_id"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("date"))
    active = groups.select("key", "date").distinct().withColumn("place", place)

    # A user's active day counts for all periods that start after their previous one.
    previous = F.lag("place").over(Window.partitionBy("key", "user_id").orderBy("place"))
    firsts = (
        groups.join(active, ["key", "date"])
        .select("key", F.col("place").alias("to"), (F.coalesce(previous, F.lit(0)) + 1).alias("from"))
        .groupBy("key", "from", "to")
        .agg(F.count("*").alias("n"))
    )
    starts = active.select("key", F.col("date").alias("from_date"), F.col("place").alias("from"))
    ends = active.select("key", F.col("date").alias("to_date"), F.col("place").alias("to"))
    periods = starts.join(ends, "key").where(F.col("from") <= F.col("to")).join(firsts, ["key", "from", "to"], "left")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    first_on_day = F.sum("n").over(Window.partitionBy("key", "to").orderBy("from").rowsBetween(*so_far))
    users = F.sum("n").over(Window.partitionBy("key", "from").orderBy("to").rowsBetween(*so_far))
    feature = F.when(F.col("key") != "", F.substr("key", F.lit(2))).alias("feature_id")
    return periods.withColumn("n", first_on_day).withColumn("users", users).select(feature, "from_date", "to_date", "users")


def weekly_latency(stored: DataFrame) -> DataFrame:
    """(week_start, app_version, feature_id, n, p50, p95) from latency summaries; n is exact."""
    merged = stored.groupBy(week_start("date").alias("week_start"), "app_version", "feature_id").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))]
    return merged.select("week_start", "app_version", "feature_id", F.kll_sketch_get_n_double("sketch").alias("n"), *quantiles)
