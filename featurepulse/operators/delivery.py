"""Delivery quality of the event stream: duplicates, retries, lateness, order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepulse.functions.numbers import usable_latency
from featurepulse.functions.time import MICROS_PER_DAY, utc_date
from featurepulse.operators.latency import ranked_percentiles_of_counts
from featurepulse.operators.ordering import with_position

EVENT_COLUMNS = [
    "event_id",
    "timestamp",
    "user_id",
    "event",
    "feature_id",
    "latency_ms",
    "app_version",
    "platform",
    "received_at",
    "context",
]

# Tie-break after the earliest receipt when picking one delivery of an event.
FIRST_DELIVERY_ORDER = [
    "received_at",
    "timestamp",
    "user_id",
    "event",
    "feature_id",
    "latency_ms",
    "app_version",
    "platform",
    "context",
]

# Order in which ingest writes typed events.
TIME_ORDER = [
    "timestamp",
    "user_id",
    "event",
    "feature_id",
    "event_id",
    "received_at",
    "latency_ms",
    "app_version",
    "platform",
    "context",
]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the first received delivery.

    Ties on received_at are broken by the remaining columns in
    :data:`FIRST_DELIVERY_ORDER`, ascending with nulls first; Spark orders NaN
    above all numbers and text by code point.  The pick is the minimum of a
    struct of the rows in that order: a partial minimum runs in every map
    task before the shuffle, so an id delivered a huge number of times (or a
    flood of exact copies) leaves at most one row per map task.  All rows
    without an id form one group, like a null key of a grouping.
    """
    order = [c for c in FIRST_DELIVERY_ORDER if c in events.columns]
    first = events.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_first"))
    return first.select(
        *[F.col("event_id") if c == "event_id" else F.col(f"_first.{c}").alias(c) for c in events.columns]
    )


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct receipts and their span."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("received_at").alias("receipts"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Rows per (UTC event day, whole days of delay); delay = received_at - timestamp.

    Delay is floored, so a device clock running ahead gives a negative day.
    """
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))
    delay_days = F.round((delay - F.pmod(delay, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast(
        "bigint"
    )
    return (
        events.select(utc_date(F.col("timestamp")).alias("date"), delay_days.alias("delay_days"))
        .groupBy("date", "delay_days")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def late_event_impact(events: DataFrame, publish_lag_days: int = 1) -> DataFrame:
    """How late receipts restate already-published daily figures, per (UTC day, feature).

    A day's figures are taken as published at UTC midnight ``publish_lag_days``
    after the day ends; rows received before then are in the published
    figures, all rows are in the final ones.  Columns: date, feature_id,
    published_events, final_events, late_events, published_p50, final_p50,
    published_p95, final_p95 (exact interpolated percentiles of usable
    latencies; null when a side has none).  A day and feature whose rows all
    came late has 0 published events.

    Rows are pre-counted once per (day, feature, usable latency), with all
    rows and published rows as two counts, and both figures are ranked from
    that one table in a single sorted pass that can spill.
    """
    date = utc_date(F.col("timestamp"))
    cutoff = (F.unix_date(date) + F.lit(1 + publish_lag_days)) * F.lit(MICROS_PER_DAY)
    published = F.coalesce(F.unix_micros(F.col("received_at")) < cutoff, F.lit(False))
    counts = (
        events.where(F.col("feature_id").isNotNull())
        .groupBy(date.alias("date"), "feature_id", usable_latency("latency_ms").alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.count_if(published).alias("published_cnt"))
    )
    keys = ["date", "feature_id"]
    qs = {"p50": 0.5, "p95": 0.95}
    sides = {"final_": "cnt", "published_": "published_cnt"}
    ranked = ranked_percentiles_of_counts(counts, keys, qs, sides, rows="events")
    return ranked.select(
        *keys,
        F.col("published_events").cast("bigint").alias("published_events"),
        F.col("final_events").cast("bigint").alias("final_events"),
        (F.col("final_events") - F.col("published_events")).cast("bigint").alias("late_events"),
        "published_p50",
        "final_p50",
        "published_p95",
        "final_p95",
    )


def retried_receipts(events: DataFrame) -> DataFrame:
    """First receipt of every event that was received at more than one time.

    (event_id, timestamp, first_received), one row per pair of id and event
    time; rows that share an id but not the time are different events.
    """
    return (
        events.groupBy("event_id", "timestamp")
        .agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
        .where(F.col("first_received") < F.col("last_received"))
        .drop("last_received")
    )


def repair_event_times(events: DataFrame, retried: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """All rows, with the event time of wrong device clocks replaced by the first receipt.

    A clock is wrong if the event time is later than the first receipt of the
    event or more than ``max_delay_days`` times 24 hours before it.
    ``retried`` is the result of :func:`retried_receipts`; all other events
    were first received when the row says.  It holds only the few events with
    a retry, so once written as a table Spark can broadcast it when it is
    small, and the events with their long texts are not shuffled.

    Adds ``repaired``.  Rows without an event time or a receipt stay as they are.
    """
    first = retried.select(
        F.col("event_id").alias("_id"), F.col("timestamp").alias("_time"), F.col("first_received").alias("_first")
    )
    same_event = events["event_id"].eqNullSafe(first["_id"]) & (events["timestamp"] == first["_time"])
    received = F.coalesce("_first", "received_at")
    delay = F.unix_micros(received) - F.unix_micros("timestamp")
    wrong = F.coalesce(~delay.between(0, max_delay_days * MICROS_PER_DAY), F.lit(False))
    return (
        events.join(first, same_event, "left")
        .withColumns({"repaired": wrong, "timestamp": F.when(wrong, received).otherwise(F.col("timestamp"))})
        .select(*events.columns, "repaired")
    )


def events_by_time(events: DataFrame) -> DataFrame:
    """All rows in ascending time order with a stable tie-break, numbered from 1."""
    order = [F.col(c).asc_nulls_first() for c in TIME_ORDER if c in events.columns]
    return with_position(events, order)
