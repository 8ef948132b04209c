"""Delivery handling on the event stream: first-delivery dedup and late-event split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurepulse.functions.time import MICROS_PER_HOUR
from featurepulse.operators.delivery import dedup_events
from featurepulse.streaming import changelog
from featurepulse.streaming.aggregates import DEFAULT_TRIGGER, _start_keyed, daily_feature_events

# Marks rows whose event id was emitted before.
REPLACES = "_replaces"


def _keep_first(batch: DataFrame, batch_id: int, out_path: str) -> None:
    first = dedup_events(batch)
    emitted = changelog.read_before(batch.sparkSession, out_path, batch_id)
    if emitted is None:
        kept = first.withColumn(REPLACES, F.lit(False))
    else:
        # Structs compare with missing times first, as the order of deliveries does.
        known = emitted.groupBy(F.col("event_id").alias("_id")).agg(F.min(F.struct("received_at")).alias("_known"))
        kept = (
            first.join(known, first["event_id"].eqNullSafe(known["_id"]), "left")
            .where(F.col("_known").isNull() | (F.struct("received_at") <= F.col("_known")))
            .select(*first.columns, F.col("_known").isNotNull().alias(REPLACES))
        )
    changelog.write_batch(kept, out_path, batch_id)


def start_dedup(stream: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the first received copy of each event id, across restarts.

    Each micro-batch is reduced to one row per id as :func:`dedup_events` does,
    and ids that an earlier batch emitted are dropped.  The emitted rows are a
    changelog and the memory of seen ids at once: a batch reads only their id and
    receipt.  A copy received no later than the one emitted before is written
    as a possible replacement.  Read the result with :func:`read_deduplicated`.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _keep_first(batch, batch_id, out_path)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_deduplicated(spark: SparkSession, out_path: str) -> DataFrame | None:
    """One row per event id; only ids with a possible replacement are compared again."""
    rows = changelog.read_all(spark, out_path)
    if rows is None:
        return None
    replaced = rows.where(REPLACES).select(F.col("event_id").alias("_id")).distinct()
    same_id = rows["event_id"].eqNullSafe(replaced["_id"])
    again = dedup_events(rows.join(replaced, same_id, "left_semi").drop(REPLACES))
    return rows.join(replaced, same_id, "left_anti").drop(REPLACES).unionByName(again)


def late_mask(threshold_hours: int = 48):
    """True when receipt came more than ``threshold_hours`` after the event time."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))
    return delay > F.lit(threshold_hours * MICROS_PER_HOUR)


def start_late_split(
    stream: DataFrame,
    late_path: str,
    on_time_path: str,
    checkpoint_dir: str,
    threshold_hours: int = 48,
    trigger=None,
) -> list[StreamingQuery]:
    """Late rows to a side output (file sink) and on-time counts per day and feature.

    Rows whose clock ran ahead (negative delay) are on time.
    """
    ckpt = checkpoint_dir.rstrip("/")
    late = stream.where(late_mask(threshold_hours))
    on_time = stream.where(~late_mask(threshold_hours))
    side = (
        late.writeStream.outputMode("append")
        .format("parquet")
        .option("path", late_path)
        .option("checkpointLocation", f"{ckpt}/late")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    counts = _start_keyed(daily_feature_events(on_time), on_time_path, f"{ckpt}/on_time", None, trigger)
    return [side, counts]


def read_file_sink(spark, path: str):
    """Rows committed by a file-sink query (its metadata log lists them)."""
    return spark.read.parquet(path)

