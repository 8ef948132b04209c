"""Daily metrics kept from a stream: late rows restate their own day and the users of later ones."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from featurepulse.operators import metrics as batch_metrics
from featurepulse.streaming import metrics
from tests.frames import assert_same_rows, spark_rows

SCHEMA = "timestamp timestamp, user_id string, feature_id string, latency_ms double"


def at(day: int) -> datetime:
    return datetime(2026, 3, day, 1, tzinfo=timezone.utc)


BATCHES = [
    [],
    [(at(1), "ana", None, 1.0)],
    [(at(5), "bo", "menu", 4.0), (at(5), None, "menu", 6.0), (at(6), None, "search", None), (at(20), "bo", "menu", 1.0)],
    [(at(4), "cy", "menu", 2.0), (at(4), "cy", "menu", 2.0)],
]


@pytest.fixture()
def folded(spark, tmp_out):
    def fold(batch_id: int) -> None:
        batch = spark.createDataFrame(BATCHES[batch_id], SCHEMA)
        metrics._fold_batch(batch, batch_id, f"{tmp_out}/state", f"{tmp_out}/metrics", 7)

    for batch_id in range(len(BATCHES)):
        fold(batch_id)
    return fold


def test_folded_batches_equal_metrics_of_all_rows(spark, tmp_out, folded):
    everything = spark.createDataFrame([r for rows in BATCHES for r in rows], SCHEMA)
    expected = spark_rows(batch_metrics.daily_metrics(everything, 7))
    assert_same_rows(spark_rows(metrics.read_daily_metrics(spark, f"{tmp_out}/metrics")), expected)
    folded(3)
    assert_same_rows(spark_rows(metrics.read_daily_metrics(spark, f"{tmp_out}/metrics")), expected)


def test_only_days_of_the_batch_are_ranked_again(spark, tmp_out, monkeypatch):
    ranked, real = [], metrics.ranked_percentiles

    def noted(counts, *args, **named):
        ranked.append(sorted({r.date.day for r in counts.select("date").collect()}))
        return real(counts, *args, **named)

    monkeypatch.setattr(metrics, "ranked_percentiles", noted)
    for batch_id in (2, 3):
        batch = spark.createDataFrame(BATCHES[batch_id], SCHEMA)
        metrics._fold_batch(batch, batch_id, f"{tmp_out}/state", f"{tmp_out}/metrics", 7)
    assert ranked == [[5, 6, 20], [4]]
