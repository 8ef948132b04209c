"""Approximate, sampled and synthetic outputs checked against exact answers and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from featurepulse.operators import activity, approx, counts, enrich, graph, models, sessions
from featurepulse.sources.sinks import read_events_csv, write_events_csv
from featurepulse.sources.tables import usage_events


@pytest.fixture(scope="module")
def events(spark, request):
    import os

    return usage_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).cache()


def _within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_daily_active_users(events):
    exact = {r.date: r.dau for r in activity.daily_active_users(events).where("dau > 0").collect()}
    got = {r.date: r.dau_estimate for r in approx.approx_daily_active_users(events).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) and got[d] >= 1 for d in exact)


def test_approx_rolling_active_users(events):
    exact = {r.date: r.mau_30d for r in activity.rolling_active_users(events, 30).collect()}
    got = {r.date: r.mau_estimate for r in approx.approx_rolling_active_users(events, 30).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_approx_feature_distinct_users(events):
    exact = {
        r.feature_id: r.users
        for r in counts.feature_adoption(events).where("users > 0").collect()
    }
    got = {r.feature_id: r.users_estimate for r in approx.approx_feature_distinct_users(events).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[f], exact[f]) for f in exact)


def test_sampled_feature_usage_is_reproducible_and_bounded(spark, events):
    import os

    files = usage_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    exact = {r.feature_id: r.events for r in counts.feature_usage_from_events(events).collect()}
    first = {r.feature_id: r.events_estimate for r in approx.sampled_feature_usage(files, 5).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    again = {r.feature_id: r.events_estimate for r in approx.sampled_feature_usage(files, 5).collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again
    for f, est in first.items():
        assert abs(est - exact[f]) <= 4 * math.sqrt(99 * exact[f]) + 100


def test_heavy_users_match_exact_counts(events):
    with_user = events.where(F.col("user_id").isNotNull())
    total = with_user.count()
    exact = {r.user_id: r["count"] for r in with_user.groupBy("user_id").count().collect()}
    got = {r.user_id: r.events_estimate for r in approx.heavy_users(events, 0.01).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[u] >= 0.005 * total and abs(got[u] - exact[u]) <= 0.005 * total for u in got)


def test_latency_enrichment_laws(events):
    out = enrich.enrich_latency(events, seed=3)
    assert out.columns == events.columns
    assert out.count() == events.count()
    base = (
        F.when(F.col("feature_id").isin("menu", "inventory"), 30)
        .when(F.col("feature_id").isin("matchmake", "level_load"), 60)
        .otherwise(45)
    )
    j = out.select((F.col("latency_ms") - base).alias("j"))
    stats = j.agg(
        F.min("j").alias("lo"),
        F.avg("j").alias("mean"),
        F.avg(F.when(F.col("j") == 0, 1.0).otherwise(0.0)).alias("zeros"),
        F.sum(F.when(F.col("j") != F.floor("j"), 1).otherwise(0)).alias("fractional"),
    ).first()
    assert stats.lo >= 0 and stats.fractional == 0
    assert stats.mean == pytest.approx(7.49, abs=0.25)
    assert stats.zeros == pytest.approx(0.0797, abs=0.01)
    # The same seed gives the same rows however the input is split.
    a = enrich.enrich_latency(events.repartition(3), seed=3).exceptAll(out).count()
    b = out.exceptAll(enrich.enrich_latency(events.repartition(11), seed=3)).count()
    assert a == 0 and b == 0


def test_latency_enrichment_chunks_agree(spark, odd_dir):
    raw = usage_events(spark, odd_dir)
    whole = enrich.enrich_latency(raw, seed=5)
    chunked = enrich.enrich_latency(raw, seed=5, copy_chunk=2)
    assert chunked.count() == raw.count()
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0


def test_latency_model_fit_recovers_enrichment(events):
    enriched = enrich.enrich_latency(events, seed=11)
    fit = {r.feature_id: r for r in enrich.latency_model_fit(enriched, quantile=0.0).collect()}
    assert fit["menu"].baseline_ms == 30.0
    assert fit["search"].baseline_ms == 45.0
    assert fit["search"].sigma_ms == pytest.approx(10.0, rel=0.1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_latency_model_fit_equals_brute_force(spark, request, folder):
    import numpy as np

    raw = usage_events(spark, request.getfixturevalue(folder))
    got = {r.feature_id: r for r in enrich.latency_model_fit(raw, quantile=0.1).collect()}
    pdf = raw.select("feature_id", "latency_ms").toPandas()
    pdf = pdf[pdf.feature_id.notna() & pdf.latency_ms.notna()]
    assert set(got) == set(pdf.feature_id.unique())
    for feature, group in pdf.groupby("feature_id"):
        values = group.latency_ms.to_numpy()
        baseline = math.floor(np.quantile(values, 0.1))
        j = np.floor(values[values >= baseline] - baseline)
        row = got[feature]
        assert row.n == len(values)
        assert row.baseline_ms == baseline
        assert row.mean_jitter == pytest.approx(j.mean(), rel=1e-12)
        assert row.zero_share == pytest.approx((j == 0).mean(), rel=1e-12)
        assert row.sigma_ms == pytest.approx((np.median(j) + 0.5) / 0.6744897501960817, rel=1e-12)


def test_dau_forecast_shape(events):
    rows = models.dau_forecast(events, horizon_days=7).collect()
    assert len(rows) == 7
    assert all(r.lower <= r.dau_forecast <= r.upper for r in rows)


def test_user_segments_cover_users(events):
    seg = models.user_usage_segments(events, k=4)
    users = events.where("user_id IS NOT NULL AND feature_id IS NOT NULL").select("user_id").distinct()
    assert seg.count() == users.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_enrichment_ignores_session_zone_and_draws_per_microsecond(spark):
    rows = spark.range(600).select(
        F.timestamp_micros(F.lit(1_740_000_000_000_000) + F.col("id")).alias("timestamp"), F.lit("menu").alias("feature_id")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for name in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", name)
        enriched = enrich.enrich_latency(rows, seed=1)
        results.append(sorted((r.t, r.latency_ms) for r in enriched.select(F.unix_micros("timestamp").alias("t"), "latency_ms").collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1]
    assert len({latency for _, latency in results[0]}) > 10


def test_forecast_without_saturdays_uses_all_days(spark):
    days = spark.range(100).select((F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int"))).alias("d")).where(F.dayofweek("d") != 7)
    rows = days.select(F.col("d").cast("timestamp_ntz").cast("string").alias("t"), F.explode(F.sequence(F.lit(1), F.lit(20))).alias("user_id"))
    events = rows.select(F.to_timestamp(F.concat("t", F.lit("Z"))).alias("timestamp"), F.col("user_id").cast("string"))
    got = models.dau_forecast(events, horizon_days=7).collect()
    assert {r.trained_days for r in got} == {days.count()}
    assert all(r.dau_forecast == pytest.approx(20, abs=0.5) for r in got)


def test_segments_keep_every_feature_apart(spark):
    rows = [(f"u{f}_{i}", f"f{f:02}") for f in range(30) for i in range(3)]
    seg = models.user_usage_segments(spark.createDataFrame(rows, "user_id string, feature_id string"), k=30)
    by_feature = {}
    for r in seg.collect():
        by_feature.setdefault(r.top_feature, set()).add(r.segment)
    # Users of one feature only always share a segment; rare features are not merged into one.
    assert all(len(s) == 1 for s in by_feature.values())
    assert len(set.union(*by_feature.values())) > 21


def test_scores_that_do_not_settle_raise(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "feature_id string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="after 10 iterations"):
        graph.stationary_scores(nodes, edges, max_iterations=10)


def test_csv_export_keeps_empty_strings(spark, tmp_out):
    rows = spark.createDataFrame([("", "a"), (None, "b"), (" ", "c")], "user_id string, event string")
    write_events_csv(spark, rows, tmp_out + "/csv")
    assert sorted(read_events_csv(spark, tmp_out + "/csv", rows.schema).collect(), key=lambda r: r.event) == rows.collect()


def test_enrichment_deals_more_rows_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 10)
    events = spark.range(400).selectExpr("id AS event_id", "concat('lab_', id % 3) AS feature_id")
    enriched = enrich.enrich_latency(events, 1)
    assert enriched.rdd.getNumPartitions() == 40
    assert enriched.select("event_id").distinct().count() == 400
