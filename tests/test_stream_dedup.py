"""First deliveries kept over several runs of a stream."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from featurepulse.operators.delivery import EVENT_COLUMNS, dedup_events
from featurepulse.streaming import aggregates, changelog, deliveries

SCHEMA = "event_id long, timestamp timestamp, user_id string, event string, feature_id string, latency_ms double, app_version string, platform string, received_at timestamp, context string"


def delivery(event_id: int, minute: int, user: str) -> tuple:
    at = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)
    return (event_id, at, user, "open", "menu", float("nan"), None, "web", at.replace(minute=minute), None)


def test_later_copies_are_dropped_and_equal_receipts_settled(spark, tmp_out):
    # Made up for the test: a retry, a copy of equal receipt that comes first, and one that comes last.
    runs = [
        [delivery(1, 1, "b"), delivery(1, 2, "a"), delivery(2, 5, "m"), delivery(3, 5, "m")],
        [delivery(1, 3, "a"), delivery(2, 5, "c"), delivery(3, 5, "x"), delivery(4, 6, "y")],
    ]
    source, out = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "out")
    for rows in runs:
        df = spark.createDataFrame(rows, SCHEMA)
        df.write.mode("append").parquet(source)
        query = deliveries.start_dedup(aggregates.event_stream(spark, source, df.schema), out, os.path.join(tmp_out, "q"))
        query.awaitTermination()
    got = deliveries.read_deduplicated(spark, out)
    assert got.columns == EVENT_COLUMNS
    assert sorted((r.event_id, r.user_id) for r in got.collect()) == [(1, "b"), (2, "c"), (3, "m"), (4, "y")]
    assert sorted(map(str, got.collect())) == sorted(map(str, dedup_events(spark.read.parquet(source)).collect()))
    assert changelog.read_all(spark, out).where("event_id = 1").count() == 1
