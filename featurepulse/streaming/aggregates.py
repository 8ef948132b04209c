"""Streaming aggregates of the event stream, exact and counting late rows.

Windows are UTC days (or hours) of the event time, not of receipt.  No
watermark is set: every row counts however late it arrives, and state is
one entry per (day, feature) or per distinct (day, user), which grows with
calendar time rather than with rows.  Daily percentiles keep counted values
in a durable changelog instead of streaming state (see
:func:`start_daily_latency_percentiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurepulse.functions.time import utc_date, utc_hour
from featurepulse.operators.latency import daily_value_counts, ranked_percentiles
from featurepulse.streaming import changelog

DEFAULT_TRIGGER = {"availableNow": True}


def event_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed events from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start_keyed(
    aggregated: DataFrame, out_path: str, checkpoint: str, name: str, trigger: dict | None
) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, out_path, batch_id)

    writer = aggregated.writeStream.outputMode("update")
    if name:
        writer = writer.queryName(name)
    return (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def daily_feature_events(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("feature_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("date"), "feature_id")
        .groupBy("date", "feature_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def hourly_feature_events(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("feature_id").isNotNull())
        .select(utc_hour(F.col("timestamp")).alias("hour"), "feature_id")
        .groupBy("hour", "feature_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def daily_active_users(stream: DataFrame) -> DataFrame:
    """Exact DAU: (day, user) pairs deduplicated in state, then counted per day."""
    pairs = stream.select(utc_date(F.col("timestamp")).alias("date"), "user_id").dropDuplicates(
        ["date", "user_id"]
    )
    return pairs.groupBy("date").agg(F.count("user_id").alias("dau"))


def trailing_active_users(stream: DataFrame, window_days: int) -> DataFrame:
    """(date, mau_{N}d) for every day some active user's window covers.

    Each distinct (day, user) is spread over the ``window_days`` days whose
    trailing window contains it, deduplicated again per (window day, user)
    and counted.
    """
    pairs = (
        stream.where(F.col("user_id").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("day"), "user_id")
        .dropDuplicates(["day", "user_id"])
    )
    spread = pairs.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), window_days - 1))).alias("date"),
        "user_id",
    ).dropDuplicates(["date", "user_id"])
    return spread.groupBy("date").agg(F.count(F.lit(1)).alias(f"mau_{window_days}d"))


def start_daily_feature_events(stream, out_path, checkpoint, trigger=None) -> StreamingQuery:
    return _start_keyed(daily_feature_events(stream), out_path, checkpoint, None, trigger)


def start_hourly_feature_events(stream, out_path, checkpoint, trigger=None) -> StreamingQuery:
    return _start_keyed(hourly_feature_events(stream), out_path, checkpoint, None, trigger)


def start_daily_active_users(stream, out_path, checkpoint, trigger=None) -> StreamingQuery:
    return _start_keyed(daily_active_users(stream), out_path, checkpoint, None, trigger)


def _fold_latency_percentiles(batch: DataFrame, batch_id: int, counts_path: str, out_path: str) -> None:
    counts = daily_value_counts(batch)
    changelog.write_batch(counts, counts_path, batch_id, ["date"])
    # One value per calendar day present in the batch: a bounded list.
    days = sorted(r.date for r in counts.select("date").distinct().collect())
    if not days:
        return
    touched = batch.sparkSession.read.parquet(counts_path).where(F.col("date").isin(days))
    stats = ranked_percentiles(touched, ["date", "feature_id"], {"p50": 0.5, "p95": 0.95})
    changelog.write_batch(stats.select("date", "feature_id", "p50", "p95"), out_path, batch_id)


def start_daily_latency_percentiles(
    stream, out_path, checkpoint, trigger=None, counts_path: str | None = None
) -> StreamingQuery:
    """Exact daily p50 / p95 per feature, kept current from the event stream.

    A percentile aggregate in streaming state would keep every distinct
    latency of a (day, feature) in one state entry, rewritten each batch.
    Instead each micro-batch appends its rows counted per (day, feature,
    usable latency) to a durable counts changelog (by default inside the
    checkpoint folder), and the days the batch touched are ranked again from
    all their counts in a sorted pass that can spill.  Replaying a batch
    rewrites the same partitions.  Read the result with :func:`read_keyed`
    on keys (date, feature_id).
    """
    counts = counts_path or f"{checkpoint.rstrip('/')}/value-counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _fold_latency_percentiles(batch, batch_id, counts, out_path)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_rolling_active_users(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, window_days: int = 7, trigger=None
) -> list[StreamingQuery]:
    """Two queries: DAU per day and trailing users per covered day.

    Read the result with :func:`read_rolling_active_users`, which keeps the
    days that have an active user of their own.
    """
    base, ckpt = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    return [
        _start_keyed(daily_active_users(stream), f"{base}/dau", f"{ckpt}/dau", None, trigger),
        _start_keyed(
            trailing_active_users(stream, window_days), f"{base}/trailing", f"{ckpt}/trailing", None, trigger
        ),
    ]


def read_keyed(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame | None:
    """Current rows of a keyed streaming result."""
    return changelog.read_latest(spark, out_path, keys)


def read_rolling_active_users(spark: SparkSession, out_dir: str, window_days: int = 7) -> DataFrame:
    base = out_dir.rstrip("/")
    dau = changelog.read_latest(spark, f"{base}/dau", ["date"]).where(F.col("dau") > 0)
    trailing = changelog.read_latest(spark, f"{base}/trailing", ["date"])
    return trailing.join(dau.select("date"), "date", "left_semi").select("date", f"mau_{window_days}d")
