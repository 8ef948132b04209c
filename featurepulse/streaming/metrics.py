"""Keeping the daily metrics table current from the event stream.

Each micro-batch is folded into two durable state tables, both changelogs
partitioned by event day and batch:

- ``values``: rows counted per (date, feature_id, latency value), with a null
  value for rows without a usable latency; sums give event counts and the
  counted values are ranked for exact percentiles in a sorted pass that can
  spill, so a hot feature-day needs no value buffer in memory;
- ``pairs``: distinct (date, user_id) pairs of the batch.

The batch's event days decide what to recompute.  On those days, counts and
percentiles are ranked anew from ``values``, read with partition pruning.  A late
event also changes the rolling users of the following ``N - 1`` days: rows stored
for them keep their counts and percentiles and get new users only.  The rebuilt
rows are written to the metrics changelog; the current table is the latest row
per (date, feature_id).  Replaying a batch rewrites the same partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from featurepulse.operators.activity import active_user_days, rolling_sweep
from featurepulse.operators.latency import daily_value_counts, ranked_percentiles
from featurepulse.operators.metrics import with_users
from featurepulse.streaming import changelog
from featurepulse.streaming.aggregates import DEFAULT_TRIGGER

METRIC_KEYS = ["date", "feature_id"]


def _in_days(days: list[dt.date]):
    return F.col("date").isin([F.lit(d) for d in days]) if days else F.lit(False)


def _add_to_state(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch's rows by day; the state table with them."""
    changelog.write_batch(rows, path, batch_id, ["date"])
    schema = StructType([*rows.schema, StructField(changelog.BATCH_COLUMN, LongType())])
    return rows.sparkSession.read.schema(schema).parquet(path)


def _fold_batch(batch: DataFrame, batch_id: int, state_dir: str, out_path: str, window_days: int) -> None:
    spark = batch.sparkSession
    values = _add_to_state(daily_value_counts(batch), f"{state_dir}/values", batch_id)
    pairs = _add_to_state(active_user_days(batch), f"{state_dir}/pairs", batch_id)

    # One value per calendar day present in the batch: a bounded list.
    written = [t.where(F.col(changelog.BATCH_COLUMN) == batch_id).select("date") for t in (values, pairs)]
    batch_days = sorted(r.date for r in written[0].union(written[1]).distinct().collect())
    if not batch_days:
        return
    touched = {d + dt.timedelta(days=k) for d in batch_days for k in range(window_days)}
    needed = sorted({d - dt.timedelta(days=k) for d in touched for k in range(window_days)})

    on_batch_days = values.where(_in_days(batch_days))
    stats = ranked_percentiles(on_batch_days, METRIC_KEYS, {"p50": 0.5, "p95": 0.95}, rows="events")
    stats = stats.select(*METRIC_KEYS, "events", "p50", "p95")
    stored = changelog.read_latest(spark, out_path, METRIC_KEYS, before=batch_id)
    if stored is not None:
        later = stored.where(_in_days(sorted(touched - set(batch_days))))
        stats = stats.unionByName(later.select(*stats.columns))
    # Dealt by user, the pairs are made distinct and swept without a second shuffle.
    active = pairs.where(_in_days(needed)).select("date", "user_id").repartition("user_id").distinct()
    swept = rolling_sweep(active, window_days, [])
    users = swept.where(F.col("starts") > 0).select(
        "date", F.col("starts").alias("dau"), F.col("active").alias(f"mau_{window_days}d")
    )
    changelog.write_batch(with_users(stats, users, window_days), out_path, batch_id)


def start_daily_metrics(
    stream: DataFrame,
    out_path: str,
    state_dir: str,
    checkpoint: str,
    window_days: int = 30,
    trigger=None,
) -> StreamingQuery:
    """Maintain daily metrics (``window_days`` rolling users) from an event stream."""
    state = state_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _fold_batch(batch, batch_id, state, out_path, window_days)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_daily_metrics(spark: SparkSession, out_path: str) -> DataFrame:
    """The current metrics table: the latest row of each (date, feature_id)."""
    return changelog.read_latest(spark, out_path, METRIC_KEYS)
