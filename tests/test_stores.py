"""Activity and latency tables stored by day."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from featurepulse.operators.activity import rolling_active_users
from featurepulse.plans import stores, warehouse
from featurepulse.sources import days, tables
from tests.test_upkeep import files


@pytest.mark.parametrize("window", [1, 7, 30])
def test_periods_agree_with_rolling_users(spark, small_dir, window):
    events = tables.usage_events(spark, small_dir)
    rolling = {r.date: r[1] for r in rolling_active_users(events, window).collect()}
    found = defaultdict(int)
    for r in stores.users_by_period(stores.activity(events)).where("feature_id IS NULL").collect():
        if r.from_date > r.to_date - timedelta(window):
            found[r.to_date] = max(found[r.to_date], r.users)
    assert found == rolling


def test_a_new_day_rewrites_only_itself(spark, tmp_out):
    rows = [(datetime(2026, 3, d, tzinfo=timezone.utc), f"u{d % 3}", "menu") for d in range(1, 6)]
    schema = "timestamp timestamp, user_id string, feature_id string"
    path = f"{tmp_out}/activity"
    stores.store_days(spark, stores.activity(spark.createDataFrame(rows[:4], schema)), path)
    before = files(path)
    stores.store_days(spark, stores.activity(spark.createDataFrame(rows, schema)), path, [rows[4][0].date()])
    after = files(path)
    assert {d: after[d] for d in before} == before and len(after) == 5
    whole = {tuple(r) for r in stores.users_by_period(stores.activity(spark.createDataFrame(rows, schema))).collect()}
    assert {tuple(r) for r in stores.users_by_period(days.read_days(spark, path, stores.ACTIVITY)).collect()} == whole


def assert_within_error(v: float, values: list[float], q: float) -> None:
    n, ranked = len(values), sorted(values)
    assert v in ranked
    assert bisect_left(ranked, v) <= q * n + 0.01 * n + 1
    assert bisect_right(ranked, v) >= q * n - 0.01 * n


def test_weekly_latency_is_within_its_error(spark, odd_dir):
    groups = defaultdict(list)
    for r in tables.usage_events(spark, odd_dir).selectExpr("unix_micros(timestamp) DIV 86400000000 AS day", "app_version", "feature_id", "latency_ms").collect():
        if r.feature_id is not None and r.latency_ms is not None and r.latency_ms == r.latency_ms:
            groups[(r.day + 3) // 7, r.app_version, r.feature_id].append(r.latency_ms)
    rows = warehouse.latency_summary_store(spark, odd_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[((r.week_start - datetime(1970, 1, 1).date()).days + 3) // 7, r.app_version, r.feature_id]
        assert r.n == len(values)
        assert_within_error(r.p50, values, 0.5)
        assert_within_error(r.p95, values, 0.95)


def test_a_large_group_stays_small_and_within_its_error(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(4, 1) for _ in range(60_000)] + [30_000.0] * 500
    rows = [(datetime(2026, 3, 2 + i % 7, tzinfo=timezone.utc), None, "menu", v) for i, v in enumerate(values)]
    events = spark.createDataFrame(rows, "timestamp timestamp, app_version string, feature_id string, latency_ms double").repartition(4)
    summaries = stores.latency_summaries(events).cache()
    assert summaries.selectExpr("max(length(sketch))").first()[0] < 64_000
    row = stores.weekly_latency(summaries).first()
    assert row.n == len(values)
    assert_within_error(row.p50, values, 0.5)
    assert_within_error(row.p95, values, 0.95)
