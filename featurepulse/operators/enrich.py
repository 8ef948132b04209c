"""Synthetic latency: a per-feature baseline plus random whole-millisecond jitter.

Used to give event tables without measured latency a plausible one, and to
calibrate that model from observed latencies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepulse.functions.noise import seeded_half_normal_jitter
from featurepulse.operators.latency import latency_value_counts, ranked_percentiles
from featurepulse.operators.sessions import _dealt

# Baseline latency in ms per feature; every other feature (and a missing one) gets the default.
BASELINE_MS = {"menu": 30, "inventory": 30, "matchmake": 60, "level_load": 60}
DEFAULT_BASELINE_MS = 45
JITTER_SIGMA_MS = 10.0


def baseline_latency(feature: str = "feature_id", columns: list[str] | None = None):
    """Baseline column: exact, case- and space-sensitive match on the feature id."""
    if columns is not None and feature not in columns:
        return F.lit(float(DEFAULT_BASELINE_MS))
    expr = F.lit(float(DEFAULT_BASELINE_MS))
    for name, ms in reversed(list(BASELINE_MS.items())):
        expr = F.when(F.col(feature) == F.lit(name), F.lit(float(ms))).otherwise(expr)
    return expr


# Copies of one row that a single task counts or regenerates.
COPY_CHUNK = 1_000_000


# Enough for few rows to share one by chance, few enough to count them all in little memory.
HASH_BUCKETS = 1 << 20


def _numbered(rows: DataFrame, content: list[str]) -> DataFrame:
    """Every row's ``content`` with its index among identical copies."""
    copies = F.sequence(F.lit(1).cast("bigint"), F.col("_n"))
    return rows.groupBy(*content).agg(F.count(F.lit(1)).alias("_n")).select(*content, F.explode(copies).alias("_copy"))


def _numbered_in_chunks(rows: DataFrame, content: list[str], copy_chunk: int) -> DataFrame:
    """As :func:`_numbered`, the copies of one row spread over tasks."""
    one, chunk = F.lit(1).cast("bigint"), F.lit(copy_chunk).cast("bigint")
    last_chunk = F.floor((F.col("_n") - one) / chunk).cast("bigint")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*content, "_n", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
        .repartition(tasks, "_chunk", *content)
        .select(
            *content,
            F.explode(
                F.sequence(F.col("_chunk") * chunk + one, F.least((F.col("_chunk") + one) * chunk, F.col("_n")))
            ).alias("_copy"),
        )
    )


def enrich_latency(
    events: DataFrame, seed: int, sigma: float = JITTER_SIGMA_MS, copy_chunk: int = COPY_CHUNK
) -> DataFrame:
    """Overwrite (or append) latency_ms with baseline + floor(|N(0, sigma)|).

    Each row gets its own draw from a hash of the seed, the row's content and
    its index among identical copies, so results do not depend on how the
    data is split and exact copies still draw independently.  Columns keep
    their order; latency_ms is appended when the input has none.

    Plan: rows that agree on everything but latency are counted, then
    regenerated with their copy index 1..n -- exact, because the latency they
    differ in is overwritten.  More rows are dealt to more tasks, so what one
    task counts stays bounded.  A flood of identical rows would meet in one of
    them: counts per hash bucket tell where more than ``copy_chunk`` rows
    would, and those rows are counted before the shuffle, their copies
    regenerated in chunks of ``copy_chunk`` spread over tasks.
    """
    cols = events.columns
    content = [c for c in cols if c != "latency_ms"]
    bucket = F.pmod(F.xxhash64(*content), F.lit(HASH_BUCKETS))
    sizes = events.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    n_rows = sizes.agg(F.sum("n")).first()[0] or 0
    # At most one bucket per ``copy_chunk`` rows.
    floods = [r.bucket for r in sizes.where(F.col("n") > copy_chunk).collect()]
    keyed = _numbered(_dealt(events.where(~bucket.isin(floods)).select(*content), n_rows, *content), content)
    if floods:
        keyed = keyed.unionByName(_numbered_in_chunks(events.where(bucket.isin(floods)), content, copy_chunk))
    # Instants count by their microseconds: as text they would follow the session time zone and lose digits.
    instants = {name for name, kind in events.dtypes if kind == "timestamp"}
    parts = [F.unix_micros(c).alias(c) if c in instants else F.col(c) for c in content]
    key = F.to_json(F.struct(*parts, F.col("_copy")), {"ignoreNullFields": "false"})
    latency = baseline_latency("feature_id", cols) + seeded_half_normal_jitter(seed, key, sigma)
    out_cols = cols if "latency_ms" in cols else cols + ["latency_ms"]
    return keyed.withColumn("latency_ms", latency.cast("double")).select(*out_cols)


def latency_model_fit(events: DataFrame, quantile: float = 0.01) -> DataFrame:
    """Fit baseline + half-normal jitter per feature from observed latencies.

    baseline is the floor of the feature's ``quantile`` latency, robust to a
    few zero, negative or glitch values; jitter is floor(latency - baseline)
    over values at or above it.  The median of |N(0, sigma)| is
    0.6745 sigma, so sigma = (median jitter + 1/2) / 0.6745; the median keeps
    timeouts (tens of seconds) from inflating the fit.  The observed mean
    jitter and share of zero jitter are reported next to the model's
    expectations (sigma * sqrt(2/pi) - 1/2 and erf(1 / (sigma sqrt 2))).

    Plan: latencies are pre-counted per (feature, value) and the baseline
    quantile is ranked from those counts; jitter is then counted per
    (feature, jitter) from the value counts, and its median, mean and zero
    share come from that compact table.  No step holds a feature's values in
    memory, so one feature may carry a large share of all rows.

    Columns: feature_id, n, baseline_ms, sigma_ms, mean_jitter, zero_share,
    model_mean_jitter, model_zero_share.
    """
    counts = latency_value_counts(events.where(F.col("feature_id").isNotNull()), ["feature_id"])
    base = ranked_percentiles(counts, ["feature_id"], {"q": quantile}).select(
        "feature_id", "n", F.floor("q").alias("baseline")
    )
    jitter = (
        counts.join(base, "feature_id")
        .where(F.col("value") >= F.col("baseline"))
        .groupBy("feature_id", F.floor(F.col("value") - F.col("baseline")).alias("value"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    median = ranked_percentiles(jitter, ["feature_id"], {"median_jitter": 0.5}).select(
        "feature_id", "median_jitter"
    )
    moments = jitter.groupBy("feature_id").agg(
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean_jitter"),
        (F.sum(F.when(F.col("value") == 0, F.col("cnt")).otherwise(F.lit(0))) / F.sum("cnt")).alias(
            "zero_share"
        ),
    )
    fitted = (
        base.join(median, "feature_id")
        .join(moments, "feature_id")
        .withColumn("sigma_ms", (F.col("median_jitter") + F.lit(0.5)) / F.lit(_HALF_NORMAL_MEDIAN))
    )
    sigma = F.col("sigma_ms")
    return fitted.select(
        "feature_id",
        "n",
        F.col("baseline").cast("double").alias("baseline_ms"),
        "sigma_ms",
        "mean_jitter",
        "zero_share",
        (sigma * F.lit(math.sqrt(2.0 / math.pi)) - F.lit(0.5)).alias("model_mean_jitter"),
        _erf(F.lit(1.0) / (sigma * F.lit(math.sqrt(2.0)))).alias("model_zero_share"),
    )


# Median of the standard half-normal distribution.
_HALF_NORMAL_MEDIAN = 0.6744897501960817


def _erf(x):
    """Abramowitz-Stegun 7.1.26 approximation of erf for x >= 0 (error below 1.5e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (
        F.lit(0.254829592)
        + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429))))
    )
    return F.lit(1.0) - poly * F.exp(-x * x)
