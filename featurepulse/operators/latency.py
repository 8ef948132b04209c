"""Exact and approximate latency distributions.

Percentiles are exact and linearly interpolated: over the ascending values of
a group (NaN and null left out), the value at position ``(n - 1) * q`` with
the first position 0, interpolated between the two neighbouring values.
Spark's ``percentile`` aggregate computes exactly this, but it keeps a
group's distinct values in one in-memory map; latencies are fractional, so on
a hot feature that map grows with the data.  The exact percentiles here
therefore pre-count rows per (group, value) -- a shuffle keyed by the value
too, so a hot feature is spread over many tasks -- and rank the compact
(group, value, count) rows.  Ranking cuts each group into narrow bands of
values: the totals of the bands say how many values come before each, so the
bands of one hot group are sorted by different tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.functions.numbers import usable_latency
from featurepulse.functions.time import utc_date


BANDS_PER_DOUBLING = 64


def value_band(value: Column) -> Column:
    """Number of the narrow range a value lies in; larger values never have a smaller number.

    Bands grow with the value (about 1% wide), which suits latencies of any
    unit.  Zero and null share band 0.
    """
    # Doubles lie between 2^-1074 and 2^1024; the offset keeps every band of a positive value above 0.
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1025.0)) * BANDS_PER_DOUBLING) + 1075 * BANDS_PER_DOUBLING
    return F.when(value < 0, -1 - size).when(value > 0, 1 + size).otherwise(0).cast("long")


def valid_latency_events(events: DataFrame) -> DataFrame:
    """Rows with a feature and a latency that is neither null nor NaN; columns unchanged."""
    lat = F.col("latency_ms")
    return events.where(F.col("feature_id").isNotNull() & lat.isNotNull() & ~F.isnan(lat))


def daily_value_counts(events: DataFrame) -> DataFrame:
    """(date, feature_id, value, cnt) for every row with a feature.

    value is the usable latency, or null for a missing or NaN one, so the
    counts of a group add up to all of its rows while ranking sees only the
    usable values.
    """
    return (
        events.where(F.col("feature_id").isNotNull())
        .groupBy(
            utc_date(F.col("timestamp")).alias("date"),
            "feature_id",
            usable_latency("latency_ms").alias("value"),
        )
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def daily_latency_percentiles(events: DataFrame) -> DataFrame:
    """Exact p50 and p95 per (UTC date, feature); null when a group has no usable latency."""
    counts = daily_value_counts(events)
    return ranked_percentiles(counts, ["date", "feature_id"], {"p50": 0.5, "p95": 0.95}).select(
        "date", "feature_id", "p50", "p95"
    )


def latency_value_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., value, cnt): usable latencies pre-counted per group and value."""
    lat = F.col("latency_ms")
    return (
        events.where(lat.isNotNull() & ~F.isnan(lat))
        .groupBy(*keys, lat.alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def ranked_percentiles(
    counts: DataFrame, keys: list[str], qs: dict[str, float], rows: str | None = None, count: str = "cnt"
) -> DataFrame:
    """(keys..., n, <name>...) exact interpolated percentiles from (keys..., value, cnt).

    Instead of an in-memory buffer of a group's distinct values, the counted
    values are sorted per band of a group (a sort that spills to disk), and the
    running count, on top of all lower bands, gives each value the range of
    ranks it covers.  The value at
    position (n - 1) * q is the one covering rank floor of it, interpolated
    towards the one covering the next rank.  Used where one group may hold a
    large share of all rows, so its distinct values need not fit in memory.

    A null value counts rows without a usable value: they are left out of n
    and the ranks (a group with only those gets null percentiles).  When
    ``rows`` names a column, it carries every row of the group, null values
    included.  ``count`` names the count column.
    """
    return ranked_percentiles_of_counts(counts, keys, qs, {"": count}, rows)


def ranked_percentiles_of_counts(
    counts: DataFrame, keys: list[str], qs: dict[str, float], sides: dict[str, str], rows: str | None = None
) -> DataFrame:
    """Percentiles of several counts of the same counted values, ranked together.

    ``sides`` maps an output prefix to a count column of ``counts``; each
    side gets ``<prefix>n``, ``<prefix><rows>`` (when ``rows`` is given) and
    ``<prefix><name>`` for every quantile, as :func:`ranked_percentiles`
    computes them.  One table counting, say, all rows and a subset of them is
    thus shuffled and sorted once for both.
    """
    usable = {f"_{p}cnt": F.when(F.col("value").isNotNull(), F.col(c)).otherwise(F.lit(0)) for p, c in sides.items()}
    banded = counts.withColumns({**usable, "_band": value_band(F.col("value"))})
    per_group = Window.partitionBy(*keys)
    lower = per_group.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    totals = banded.groupBy(*keys, "_band").agg(*[F.sum(c).alias(c) for c in usable])
    bands = totals.select(
        *[F.col(k).alias(f"_at_{k}") for k in [*keys, "_band"]],
        *[F.sum(f"_{p}cnt").over(per_group).alias(f"{p}n") for p in sides],
        *[F.coalesce(F.sum(f"_{p}cnt").over(lower), F.lit(0)).alias(f"_{p}lower") for p in sides],
    )
    same_band = [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in [*keys, "_band"]]
    running = Window.partitionBy(*keys, "_band").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = banded.join(bands, reduce(and_, same_band))
    aggs, finals = [], []
    for prefix, count in sides.items():
        cnt, upto, start, n = f"_{prefix}cnt", f"_{prefix}upto", f"_{prefix}from", f"{prefix}n"
        ranked = ranked.withColumn(upto, F.col(f"_{prefix}lower") + F.sum(cnt).over(running)).withColumn(
            start, F.col(upto) - F.col(cnt)
        )
        aggs.append(F.first(n).alias(n))
        finals.append(F.col(n))
        if rows is not None:
            aggs.append(F.sum(count).alias(f"{prefix}{rows}"))
            finals.append(F.col(f"{prefix}{rows}"))
        for name, q in qs.items():
            pos = (F.col(n) - F.lit(1)) * F.lit(q)
            lo = F.floor(pos)
            hi = F.least(lo + F.lit(1), F.col(n) - F.lit(1))

            def covers(rank, start=start, upto=upto):
                return (F.col(start) <= rank) & (rank < F.col(upto))

            lo_c, hi_c, frac_c = f"_{prefix}{name}_lo", f"_{prefix}{name}_hi", f"_{prefix}{name}_frac"
            aggs.append(F.max(F.when(covers(lo), F.col("value"))).alias(lo_c))
            aggs.append(F.max(F.when(covers(hi), F.col("value"))).alias(hi_c))
            aggs.append(F.first(pos - lo).alias(frac_c))
            # Between equal values, or right on one, there is nothing to add; with infinite ones the sum would be NaN.
            on_value = (F.col(frac_c) == 0) | (F.col(hi_c) == F.col(lo_c))
            between = F.col(lo_c) + F.col(frac_c) * (F.col(hi_c) - F.col(lo_c))
            finals.append(F.when(on_value, F.col(lo_c)).otherwise(between).alias(f"{prefix}{name}"))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, *finals)


def latency_percentiles(events: DataFrame, keys: list[str], qs: dict[str, float]) -> DataFrame:
    """(keys..., n, <name>...) exact interpolated percentiles per group.

    Groups need at least one usable latency.  Values are pre-counted per
    (group, value) and ranked by :func:`ranked_percentiles`, so a group that
    holds a large share of all rows never needs its values in memory.
    """
    return ranked_percentiles(latency_value_counts(events, keys), keys, qs)


def latency_percentiles_by_feature(events: DataFrame) -> DataFrame:
    """Exact p50, p90, p95 and p99 per feature over the whole period."""
    return latency_percentiles(
        events.where(F.col("feature_id").isNotNull()),
        ["feature_id"],
        {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99},
    )


def latency_percentiles_by_version(events: DataFrame) -> DataFrame:
    """Exact p50 and p95 per (app_version, feature); a null version is its own group."""
    return latency_percentiles(
        events.where(F.col("feature_id").isNotNull()),
        ["app_version", "feature_id"],
        {"p50": 0.5, "p95": 0.95},
    )


def latency_percentiles_by_platform(events: DataFrame) -> DataFrame:
    """Exact p50 and p95 per (platform, feature) over the whole period.

    Compares client platforms on the same feature; a null platform is its own
    group.
    """
    return latency_percentiles(
        events.where(F.col("feature_id").isNotNull()),
        ["platform", "feature_id"],
        {"p50": 0.5, "p95": 0.95},
    )


def latency_box_stats(events: DataFrame) -> DataFrame:
    """Box-plot statistics of latency per feature over all days.

    q1, median and q3 are interpolated percentiles over all usable values,
    outliers included.  With iqr = q3 - q1, ``whisker_low`` is the lesser of
    q1 and the smallest value >= q1 - 1.5 iqr, and ``whisker_high`` the greater
    of q3 and the largest value <= q3 + 1.5 iqr.  Features without a usable
    latency give no row.  Quartiles come from the rank-based percentiles; the
    whiskers from one more pass over the counted values, joined with the
    one-row-per-feature quartile table.
    """
    counts = latency_value_counts(events.where(F.col("feature_id").isNotNull()), ["feature_id"])
    quart = ranked_percentiles(counts, ["feature_id"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q1, q3 = F.col("q1"), F.col("q3")
    iqr = q3 - q1
    v = F.col("value")
    return (
        counts.join(quart, "feature_id")
        .groupBy("feature_id", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= q1 - F.lit(1.5) * iqr, v)).alias("_low"),
            F.max(F.when(v <= q3 + F.lit(1.5) * iqr, v)).alias("_high"),
        )
        .select(
            "feature_id",
            "n",
            "q1",
            "median",
            "q3",
            F.least(q1, F.col("_low")).alias("whisker_low"),
            F.greatest(q3, F.col("_high")).alias("whisker_high"),
        )
    )


def latency_trend(events: DataFrame) -> DataFrame:
    """Day-over-day change of each feature's daily p95 latency.

    One row per (date, feature) with a non-null p95; the previous value is the
    latest earlier date on which the feature has a non-null p95.
    """
    daily = daily_latency_percentiles(events).where(F.col("p95").isNotNull())
    w = Window.partitionBy("feature_id").orderBy("date")
    prev = daily.select(
        "date",
        "feature_id",
        "p95",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("p95").over(w).alias("prev_p95"),
    )
    return prev.withColumn(
        "change",
        F.when(
            F.col("prev_p95").isNotNull() & (F.col("prev_p95") != 0),
            F.col("p95") / F.col("prev_p95") - F.lit(1.0),
        ),
    )


def latency_anomaly_days(
    events: DataFrame, min_days: int = 7, threshold: float = 3.0, scale: float = 1.4826
) -> DataFrame:
    """Days when a feature's p95 stands far above its usual level.

    For each feature with at least ``min_days`` non-null daily p95 values, m is
    the median of those values and mad the median of |p95 - m|.  A day is
    flagged when p95 > m + threshold * scale * mad.
    """
    daily = daily_latency_percentiles(events).where(F.col("p95").isNotNull())
    per_feature = Window.partitionBy("feature_id")
    with_m = daily.withColumn("days", F.count(F.lit(1)).over(per_feature)).withColumn(
        "baseline", F.percentile("p95", F.lit(0.5)).over(per_feature)
    )
    with_mad = with_m.where(F.col("days") >= min_days).withColumn(
        "mad", F.percentile(F.abs(F.col("p95") - F.col("baseline")), F.lit(0.5)).over(per_feature)
    )
    limit = F.col("baseline") + F.lit(threshold * scale) * F.col("mad")
    return with_mad.where(F.col("p95") > limit).select("date", "feature_id", "p95", "baseline", "mad")


def approx_daily_latency_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p95 per feature within a rank error of about 1/accuracy.

    ``percentile_approx`` keeps a bounded-size summary per group, so a hot
    feature-day never needs its distinct values in memory.  Returned values are
    elements of the group.
    """
    lat = F.col("latency_ms")
    return (
        events.where(F.col("feature_id").isNotNull() & lat.isNotNull() & ~F.isnan(lat))
        .select(utc_date(F.col("timestamp")).alias("date"), "feature_id", "latency_ms")
        .groupBy("date", "feature_id")
        .agg(F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("q"))
        .select("date", "feature_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )
