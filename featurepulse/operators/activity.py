"""Who was active when: daily, rolling, weekly and monthly active users.

Exact distinct counts over trailing windows cannot use ``count(DISTINCT)``
over a window frame, and per-day user sets do not scale.  The rolling count
here is an interval sweep over distinct (user, day) pairs:

1. each active (user, day) covers the days ``[day, stop)`` where ``stop`` is
   the earlier of the user's next active day and ``day + N``, so one user's
   intervals never overlap;
2. every pair emits +1 at ``day`` and -1 at ``stop``;
3. summing the deltas per day and taking a running sum over days gives the
   number of users whose coverage includes the day.

This emits two rows per active user-day whatever N is.  The only unpartitioned
step is the running sum over days, which sees at most two rows per calendar
day.  Per-user work is over distinct days, so a hot account that sends a large
share of all rows contributes one row per day it was active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.functions.time import month_start, utc_date, week_start


def with_utc_date(events: DataFrame, ts: str = "timestamp", name: str = "date") -> DataFrame:
    """Add the UTC calendar day of the event time."""
    return events.withColumn(name, utc_date(F.col(ts)))


def active_user_days(events: DataFrame) -> DataFrame:
    """Distinct (date, user_id) pairs of rows with a user; ids are exact text."""
    return (
        events.where(F.col("user_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("date"), "user_id")
        .distinct()
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per UTC day over all features; 0 for a day of only null users."""
    return (
        events.select(utc_date(F.col("timestamp")).alias("date"), "user_id")
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("dau"))
    )


def rolling_sweep(pairs: DataFrame, window_days: int, keys: list[str]) -> DataFrame:
    """Interval sweep over distinct (keys..., user_id, date) pairs.

    Returns (keys..., date, active, starts) for every day on which some
    interval starts or stops; ``starts`` is the number of users active that
    very day and ``active`` the number covered by the trailing window.
    """
    if window_days < 1:
        raise ValueError(f"window_days must be at least 1, got {window_days}")
    per_user = Window.partitionBy(*keys, "user_id").orderBy("date")
    intervals = pairs.withColumn(
        "stop", F.least(F.lead("date").over(per_user), F.date_add("date", window_days))
    )
    deltas = intervals.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("date").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("stop").alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).select(*keys, "d.day", "d.delta")
    per_day = deltas.groupBy(*keys, "day").agg(
        F.sum("delta").alias("net"), F.count_if(F.col("delta") > 0).alias("starts")
    )
    running = Window.partitionBy(*keys).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        *keys,
        F.col("day").alias("date"),
        F.sum("net").over(running).alias("active"),
        "starts",
    )


def rolling_active_users(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Exact distinct users over the trailing ``window_days`` calendar days.

    One row per UTC day with at least one non-null user: (date, mau_{N}d).
    Days without rows use up the window but get no row; windows at the start
    are partial and still reported.
    """
    swept = rolling_sweep(active_user_days(events), window_days, [])
    return swept.where(F.col("starts") > 0).select(
        "date", F.col("active").alias(f"mau_{window_days}d")
    )


def daily_and_rolling_users(events: DataFrame, window_days: int = 30) -> DataFrame:
    """(date, dau, mau_{N}d) for days with a non-null user, from one sweep."""
    swept = rolling_sweep(active_user_days(events), window_days, [])
    return swept.where(F.col("starts") > 0).select(
        "date",
        F.col("starts").alias("dau"),
        F.col("active").alias(f"mau_{window_days}d"),
    )


def feature_daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users of each feature per UTC day; 0 when all its rows lack a user."""
    return (
        events.where(F.col("feature_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("date"), "feature_id", "user_id")
        .groupBy("date", "feature_id")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def feature_rolling_active_users(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Exact distinct users of each feature over the trailing ``window_days`` days.

    One row per (date, feature_id) where the feature has a row with a user that
    day.  The sweep runs per feature; the running sum is partitioned by feature.
    """
    pairs = (
        events.where(F.col("feature_id").isNotNull() & F.col("user_id").isNotNull())
        .select("feature_id", utc_date(F.col("timestamp")).alias("date"), "user_id")
        .distinct()
    )
    swept = rolling_sweep(pairs, window_days, ["feature_id"])
    return swept.where(F.col("starts") > 0).select(
        "date", "feature_id", F.col("active").alias(f"users_{window_days}d")
    )


def stickiness_ratio(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily active users as a share of rolling active users, per day with a user."""
    users = daily_and_rolling_users(events, window_days)
    mau = f"mau_{window_days}d"
    return users.select(
        "date", "dau", mau, (F.col("dau").cast("double") / F.col(mau)).alias("stickiness")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and rows per calendar week starting on Monday (UTC)."""
    return (
        events.select(week_start(utc_date(F.col("timestamp"))).alias("week_start"), "user_id")
        .groupBy("week_start")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC calendar month."""
    return (
        events.select(month_start(utc_date(F.col("timestamp"))).alias("month_start"), "user_id")
        .groupBy("month_start")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def new_and_returning_users(events: DataFrame) -> DataFrame:
    """Split each day's active users into first-time and returning users.

    A user's first day is their earliest UTC day in the whole table.
    """
    pairs = active_user_days(events).withColumn(
        "first_date", F.min("date").over(Window.partitionBy("user_id"))
    )
    return (
        pairs.groupBy("date")
        .agg(
            F.count_if(F.col("date") == F.col("first_date")).alias("new_users"),
            F.count_if(F.col("date") > F.col("first_date")).alias("returning_users"),
        )
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of users first seen in a week, how many are active in each later week."""
    weeks = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", week_start(utc_date(F.col("timestamp"))).alias("week"))
        .distinct()
    )
    active = (
        weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn(
            "week_offset",
            (F.datediff(F.col("week"), F.col("cohort_week")) / F.lit(7)).cast("bigint"),
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = active.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("active_users").alias("cohort_size")
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users"
    )


def user_churn_days(events: DataFrame, gap_days: int = 7) -> DataFrame:
    """Per UTC day: active users and those who then stay away at least ``gap_days`` whole days.

    A user active on day d churns there when their next active day is more
    than ``gap_days`` later, or never comes.  That is only known once the
    ``gap_days`` days after d are inside the table, so churned_users and
    churn_rate are null for days later than the last active day minus
    ``gap_days``.  Work is over distinct (user, day) pairs: the per-user
    window sees one row per day a user was active, and the step that finds
    the last day sees one row per day.

    Columns: date, active_users, churned_users, churn_rate.
    """
    pairs = active_user_days(events).where(F.col("date").isNotNull())
    next_day = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    leaving = F.col("next_date").isNull() | (F.datediff("next_date", "date") > F.lit(gap_days))
    per_day = (
        pairs.withColumn("next_date", next_day)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("active_users"), F.count_if(leaving).alias("leaving"))
    )
    known = F.col("date") <= F.date_sub(F.max("date").over(Window.partitionBy()), gap_days)
    return per_day.select(
        "date",
        "active_users",
        F.when(known, F.col("leaving")).alias("churned_users"),
        F.when(known, F.col("leaving") / F.col("active_users")).alias("churn_rate"),
    )


def version_adoption(events: DataFrame) -> DataFrame:
    """Per UTC day and app version: distinct active users and their share of the day's users.

    Follows a release rollout.  A user seen on two versions the same day
    counts for both, so shares of a day can add up to more than one; a null
    version is its own group.  Days count only rows with a user.
    """
    rows = events.where(F.col("user_id").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("date"), "app_version", "user_id"
    )
    per_version = rows.groupBy("date", "app_version").agg(F.count_distinct("user_id").alias("users"))
    per_day = rows.groupBy("date").agg(F.count_distinct("user_id").alias("dau"))
    return per_version.join(per_day, "date").select(
        "date", "app_version", "users", (F.col("users") / F.col("dau")).alias("share")
    )


def feature_retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention per feature: of users who first used a feature in a week,
    how many use it again in each later week.

    (feature_id, cohort_week, week_offset, cohort_size, active_users); weeks
    start on Monday (UTC).  Work is over distinct (feature, user, week)
    triples, so a busy feature or account costs one row per active week.
    """
    weeks = (
        events.where(F.col("user_id").isNotNull() & F.col("feature_id").isNotNull())
        .select("feature_id", "user_id", week_start(utc_date(F.col("timestamp"))).alias("week"))
        .distinct()
    )
    first = Window.partitionBy("feature_id", "user_id")
    active = (
        weeks.withColumn("cohort_week", F.min("week").over(first))
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / F.lit(7)).cast("bigint"))
        .groupBy("feature_id", "cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = Window.partitionBy("feature_id", "cohort_week")
    return active.withColumn(
        "cohort_size", F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(size)
    ).select("feature_id", "cohort_week", "week_offset", "cohort_size", "active_users")
