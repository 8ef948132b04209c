"""The spillable rank-based percentiles equal Spark's percentile aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurepulse.operators import latency
from featurepulse.operators.latency import latency_value_counts, ranked_percentiles, value_band
from featurepulse.sources.tables import usage_events

QS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99, "p100": 1.0}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ranked_equals_percentile(spark, request, folder):
    events = usage_events(spark, request.getfixturevalue(folder)).where(F.col("feature_id").isNotNull())
    counts = latency_value_counts(events, ["feature_id"])
    got = {r.feature_id: r for r in ranked_percentiles(counts, ["feature_id"], QS).collect()}
    arr = F.array(*[F.lit(q) for q in QS.values()])
    expected = {
        r.feature_id: r
        for r in counts.groupBy("feature_id")
        .agg(F.sum("cnt").alias("n"), F.percentile("value", arr, F.col("cnt")).alias("q"))
        .collect()
    }
    assert set(got) == set(expected)
    for f, e in expected.items():
        assert got[f].n == e.n
        for i, name in enumerate(QS):
            assert got[f][name] == pytest.approx(e.q[i], rel=1e-12, abs=1e-9), (f, name)


def test_single_value_and_pair(spark):
    counts = spark.createDataFrame([("a", 7.0, 1), ("b", 48.0, 1), ("b", 63.0, 1)], "g string, value double, cnt long")
    got = {r.g: (r.n, r.p50, r.p95) for r in ranked_percentiles(counts, ["g"], {"p50": 0.5, "p95": 0.95}).collect()}
    assert got["a"] == (1, 7.0, 7.0)
    assert got["b"][0] == 2 and got["b"][1] == pytest.approx(55.5) and got["b"][2] == pytest.approx(62.25)


def test_null_values_count_as_rows_only(spark):
    counts = spark.createDataFrame(
        [("a", None, 3), ("a", 10.0, 1), ("a", 20.0, 1), ("b", None, 2)],
        "g string, value double, cnt long",
    )
    got = {
        r.g: r
        for r in ranked_percentiles(counts, ["g"], {"p50": 0.5}, rows="events").collect()
    }
    assert (got["a"].n, got["a"].events, got["a"].p50) == (2, 5, 15.0)
    assert (got["b"].n, got["b"].events, got["b"].p50) == (0, 2, None)


def test_group_spread_over_bands(spark):
    values = [-float("inf"), -300.0, -0.5, 0.0, 5e-324, 0.25, 1.0, 1.001, 40.0, 1000.0, 1e308, float("inf")]
    frame = spark.createDataFrame([(None, v, 1) for v in values], "g string, value double, cnt long")
    bands = [r.band for r in frame.orderBy("value").select(value_band(F.col("value")).alias("band")).collect()]
    assert bands == sorted(bands) and len(set(bands)) >= 10
    # Ranks 8 and 9 lie in different bands; the quantile falls half-way between them.
    got = ranked_percentiles(frame, ["g"], {"between": 8.5 / 11, "low": 1 / 11}).collect()
    assert [(r.g, r.n) for r in got] == [(None, 12)]
    assert got[0].between == pytest.approx(520.0) and got[0].low == pytest.approx(-300.0)


def test_percentiles_beside_infinite_latencies(spark):
    inf = float("inf")
    groups = {"middle": [1.0, 2.0, inf], "all": [inf, inf], "low": [-inf, 3.0, 4.0], "one": [inf]}
    rows = [(f, v) for f, values in groups.items() for v in values]
    events = spark.createDataFrame(rows, "feature_id string, latency_ms double")
    got = {r.feature_id: r.p50 for r in latency.latency_percentiles(events, ["feature_id"], {"p50": 0.5}).collect()}
    assert got == {"middle": 2.0, "all": inf, "low": 3.0, "one": inf}
