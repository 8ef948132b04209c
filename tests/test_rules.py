"""Small hand-built inputs for the semantics the metrics and jobs must keep."""

from __future__ import annotations

import datetime as dt
import os
import warnings

import pytest
from pyspark.sql import functions as F

from featurepulse.functions.numbers import parse_latency_text
from featurepulse.functions.sizes import readable_bytes
from featurepulse.functions.time import parse_event_time
from featurepulse.operators import activity, counts, enrich, latency, metrics, storage, summaries
from featurepulse.sources.optional import optional_parquet
from featurepulse.sources.sinks import write_events_parquet

EVENT_SCHEMA = "timestamp timestamp, user_id string, event string, feature_id string, latency_ms double"
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def events_df(spark, rows, schema=EVENT_SCHEMA):
    return spark.createDataFrame(rows, schema)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


@pytest.fixture()
def gapped(spark):
    nan = float("nan")
    rows = [
        (ts("2025-03-01T08:00:00Z"), "a", "use", "search", 10.0),
        (ts("2025-03-01T09:00:00Z"), "a", "use", "search", 30.0),
        (ts("2025-03-01T10:00:00Z"), "b", "use", "export", None),
        (ts("2025-03-01T11:00:00Z"), "a", "use", "export", nan),
        (ts("2025-03-01T23:30:00-05:00"), "c", "use", "search", 50.0),
        (ts("2025-03-04T00:00:00Z"), "a", "use", "search", 20.0),
        (ts("2025-03-30T12:00:00Z"), "NA", "use", "export", 40.0),
        (ts("2025-03-31T12:00:00Z"), "007", "use", "export", 60.0),
    ]
    return events_df(spark, rows)


def test_happy_path_metrics(spark):
    rows = [
        (ts("2025-08-01T14:00:01Z"), "u1", "button_click", "importer", 63.0),
        (ts("2025-08-01T14:00:05Z"), "u1", "dialog_open", "importer", 48.0),
        (ts("2025-08-01T14:02:11Z"), "u2", "build", "packager", 47.0),
    ]
    m = by_key(metrics.daily_metrics(events_df(spark, rows)), "feature_id")
    assert m[("importer",)]["events"] == 2
    assert m[("importer",)]["p50"] == pytest.approx(55.5)
    assert m[("importer",)]["p95"] == pytest.approx(62.25)
    assert m[("packager",)]["p50"] == 47.0 and m[("packager",)]["p95"] == 47.0
    assert all(r["dau"] == 2 and r["mau_30d"] == 2 for r in m.values())


def test_gapped_days_with_both_window_edges(spark, gapped):
    m3 = by_key(metrics.daily_metrics(gapped, 3), "date", "feature_id")
    m30 = by_key(metrics.daily_metrics(gapped, 30), "date", "feature_id")
    d = dt.date
    expected = {
        (d(2025, 3, 1), "export"): (2, None, None, 2, 2, 2),
        (d(2025, 3, 1), "search"): (2, 20.0, 29.0, 2, 2, 2),
        (d(2025, 3, 2), "search"): (1, 50.0, 50.0, 1, 3, 3),
        (d(2025, 3, 4), "search"): (1, 20.0, 20.0, 1, 2, 3),
        (d(2025, 3, 30), "export"): (1, 40.0, 40.0, 1, 1, 4),
        (d(2025, 3, 31), "export"): (1, 60.0, 60.0, 1, 2, 4),
    }
    assert set(m30) == set(expected)
    for key, (events, p50, p95, dau, mau3, mau30) in expected.items():
        row = m30[key]
        assert (row["events"], row["dau"], row["mau_30d"]) == (events, dau, mau30)
        assert m3[key]["mau_3d"] == mau3
        assert row["p50"] == (pytest.approx(p50) if p50 is not None else None)
        assert row["p95"] == (pytest.approx(p95) if p95 is not None else None)


def test_summaries_collapse_days_first(spark, gapped):
    m = metrics.daily_metrics(gapped, 30)
    s = summaries.metrics_summary(m).first()
    assert (s.days, s.total_events, s.features, s.max_dau, s.latest_mau) == (5, 8, 2, 2, 4)
    assert s.mean_dau == pytest.approx(1.2)
    assert s.mean_p50 == pytest.approx(38.0) and s.mean_p95 == pytest.approx(39.8)
    assert s.mau_column == "mau_30d"
    ranking = [(r.position, r.feature_id, r.events) for r in counts.feature_ranking(gapped).orderBy("position").collect()]
    assert ranking == [(1, "export", 4), (2, "search", 4)]
    raw = summaries.raw_summary(gapped).first()
    assert (raw.days, raw.events, raw.unique_users, raw.features) == (5, 8, 5, 2)


def test_rolling_laws(spark, gapped):
    dau = {r.date: r.dau for r in activity.daily_active_users(gapped).collect()}
    one = {r.date: r.mau_1d for r in activity.rolling_active_users(gapped, 1).collect()}
    assert one == {k: v for k, v in dau.items() if v > 0}
    prev = None
    for n in (1, 2, 7, 30, 60):
        cur = {r.date: r[f"mau_{n}d"] for r in activity.rolling_active_users(gapped, n).collect()}
        if prev:
            assert all(cur[k] >= prev[k] for k in cur)
        prev = cur
    with pytest.raises(ValueError):
        activity.rolling_active_users(gapped, 0)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([10, 20, 30, 40, 500], (20, 30, 40, 10, 40)),
        ([7], (7, 7, 7, 7, 7)),
        ([0, 0, 0, 100], (0, 0, 25, 0, 25)),
        ([48, 63], (51.75, 55.5, 59.25, 48, 63)),
    ],
)
def test_box_statistics(spark, values, expected):
    rows = [(ts("2025-01-01T00:00:00Z"), "u", "e", "f", float(v)) for v in values]
    rows.append((ts("2025-01-01T00:00:00Z"), "u", "e", "f", float("nan")))
    rows.append((ts("2025-01-01T00:00:00Z"), "u", "e", "f", None))
    r = latency.latency_box_stats(events_df(spark, rows)).first()
    assert r.n == len(values)
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == pytest.approx(expected)


def test_identifiers_are_opaque_text(spark):
    rows = [(ts("2025-01-01T00:00:00Z"), u, "e", f, None) for u, f in [("NA", "search"), ("null", "search "), ("007", "Search"), (" ", "search")]]
    df = events_df(spark, rows)
    assert activity.daily_active_users(df).first().dau == 4
    assert counts.feature_usage_from_events(df).count() == 3


def test_repeated_row_counts_twice_for_events_once_for_users(spark):
    row = (ts("2025-01-01T00:00:00Z"), "u", "e", "f", 1.0)
    m = metrics.daily_metrics(events_df(spark, [row, row])).first()
    assert (m.events, m.dau) == (2, 1)


def test_null_keys(spark):
    rows = [
        (ts("2025-01-01T00:00:00Z"), "u1", "e", None, None),
        (ts("2025-01-01T01:00:00Z"), "u2", "e", "f", None),
        (ts("2025-01-02T00:00:00Z"), None, "e", "f", None),
    ]
    m = by_key(metrics.daily_metrics(events_df(spark, rows)), "date")
    assert m[(dt.date(2025, 1, 1),)]["dau"] == 2
    day2 = m[(dt.date(2025, 1, 2),)]
    assert day2["dau"] == 0 and day2["mau_30d"] is None and day2["events"] == 1


def test_day_with_only_null_users_has_null_rolling_count(spark):
    rows = [(ts("2025-01-01T00:00:00Z"), None, "e", "f", None)]
    m = metrics.daily_metrics(events_df(spark, rows)).first()
    assert m.dau == 0 and m.mau_30d is None


def test_no_latency_column_gives_null_doubles(spark):
    rows = [(ts("2025-01-01T00:00:00Z"), "u", "e", "f")]
    df = spark.createDataFrame(rows, "timestamp timestamp, user_id string, event string, feature_id string")
    m = metrics.daily_metrics(df)
    assert dict(m.dtypes)["p50"] == "double" and m.first().p50 is None


def test_empty_metrics_summary(spark):
    empty = spark.createDataFrame(
        [], "date date, feature_id string, events bigint, p50 double, p95 double, dau bigint, mau_30d bigint"
    )
    s = summaries.metrics_summary(empty).first()
    assert (s.days, s.total_events, s.features) == (0, 0, 0)
    assert s.mean_dau is None and s.max_dau is None and s.latest_mau is None and s.mean_p50 is None
    t = summaries.metrics_totals(empty).first()
    assert (t.days, t.total_events, t.features) == (0, 0, 0)


def test_timestamp_forms(spark):
    texts = {
        "2025-01-01 01:02:03": ts("2025-01-01T01:02:03Z"),
        "2025-01-01": ts("2025-01-01T00:00:00Z"),
        "2025-01-01T10:00Z": ts("2025-01-01T10:00:00Z"),
        "2025-01-01T10:00:00.1234567+02:00": ts("2025-01-01T08:00:00.123456Z"),
        "12:30:00": None,
        "2025-02-30": None,
        "2025-02-30T10:00:00Z": None,
        "not-a-time": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    got = {r.t: r.p for r in df.select("t", parse_event_time("t").alias("p")).collect()}
    for k, v in texts.items():
        assert (got[k].astimezone(UTC) if got[k] else None) == v, k


def test_latency_text(spark):
    texts = {"1e3": 1000.0, "-4": -4.0, " 42": 42.0, "48.5": 48.5, "": None, "NA": None, "NaN": None,
             "inf": None, "-inf": None, "12d": None, "0x1p3": None, "slow": None, "N/A": None, "1e999": None}
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_latency_text("t").alias("v")).collect()}
    assert got == texts


def _landed(spark, header, rows):
    files = spark.createDataFrame([("f.csv", header)], "source_file string, header string")
    data = spark.createDataFrame(
        [("f.csv", i + 2, *r) for i, r in enumerate(rows)],
        "source_file string, line_no bigint, timestamp string, user_id string, event string, "
        "feature_id string, latency_ms string, app_version string",
    )
    return data, files


def test_ingest_keeps_old_output_when_a_write_fails(spark, tmp_out):
    out = os.path.join(tmp_out, "events")
    good = events_df(spark, [(ts("2025-01-01T00:00:00Z"), "u", "e", "f", 1.0)])
    write_events_parquet(spark, good, out)
    failing = good.withColumn("user_id", F.raise_error(F.lit("made-up failure for the test")).cast("string"))
    with pytest.raises(Exception):
        write_events_parquet(spark, failing, out)
    assert spark.read.parquet(out).count() == 1


def test_optional_input_is_skipped_with_a_warning(spark, tmp_out):
    path = os.path.join(tmp_out, "not-parquet.txt")
    with open(path, "w") as fh:
        fh.write("this is not parquet\n")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert optional_parquet(spark, path) is None
        assert optional_parquet(spark, os.path.join(tmp_out, "absent")) is None
    assert len(caught) == 2


def test_readable_sizes_and_ratio(spark):
    df = spark.createDataFrame([(0,), (1023,), (1024,), (1536,), (1280,), (1024**5 * 3,)], "n long")
    got = [r.s for r in df.select(readable_bytes("n").alias("s")).collect()]
    assert got == ["0.0 B", "1023.0 B", "1.0 KB", "1.5 KB", "1.2 KB", "3072.0 TB"]
    listing = spark.createDataFrame(
        [("/lake/landing/events_csv/a.csv", 0), ("/lake/landing/events_csv/_SUCCESS", 0),
         ("/lake/warehouse/events/date=2025-01-01/p.parquet", 10), ("/lake/warehouse/events/.p.parquet.crc", 4),
         ("/lake/warehouse/events/_temporary/0/x.parquet", 99)],
        "path string, length long",
    )
    r = storage.storage_footprint(listing).first()
    assert (r.csv_bytes, r.parquet_bytes, r.ratio) == (0, 10, float("inf"))
    with pytest.raises(FileNotFoundError):
        storage.storage_footprint(listing.where(~F.col("path").contains("events_csv")))


def test_enrichment_baselines(spark):
    rows = [(ts("2025-01-01T00:00:00Z"), "u", "e", f, 999.0) for f in ["menu", "matchmake", "search", "Menu", None]]
    out = {r.feature_id: r.latency_ms for r in enrich.enrich_latency(events_df(spark, rows), seed=1).collect()}
    assert out["menu"] >= 30 and out["matchmake"] >= 60 and out["search"] >= 45 and out["Menu"] >= 45
    assert out[None] >= 45
    assert all(v == int(v) and v != 999.0 for v in out.values())


def test_user_churn_days_gap_boundaries(spark):
    rows = [
        # a returns exactly 7 days later: still retained on 03-01.
        (ts("2025-03-01T10:00:00Z"), "a", "use", "search", None),
        (ts("2025-03-08T10:00:00Z"), "a", "use", "search", None),
        # b returns 8 days later: churned on 03-01; repeated row counts once.
        (ts("2025-03-01T23:59:59Z"), "b", "use", "menu", None),
        (ts("2025-03-01T23:59:59Z"), "b", "use", "menu", None),
        (ts("2025-03-09T00:00:00Z"), "b", "use", "menu", None),
        # c never returns.
        (ts("2025-03-02T00:00:00Z"), "c", "use", "menu", None),
        # z is active on the last day only; a null user counts nowhere.
        (ts("2025-03-20T12:00:00Z"), "z", "use", "menu", None),
        (ts("2025-03-20T12:00:00Z"), None, "use", "menu", None),
    ]
    got = by_key(activity.user_churn_days(events_df(spark, rows), gap_days=7), "date")
    day = dt.date.fromisoformat
    assert got[(day("2025-03-01"),)]["active_users"] == 2
    assert got[(day("2025-03-01"),)]["churned_users"] == 1
    assert got[(day("2025-03-01"),)]["churn_rate"] == pytest.approx(0.5)
    assert got[(day("2025-03-02"),)]["churned_users"] == 1
    assert got[(day("2025-03-08"),)]["churned_users"] == 1
    assert got[(day("2025-03-09"),)]["churned_users"] == 1
    # Days whose following 7 days are not all in the table stay undecided.
    assert got[(day("2025-03-20"),)]["active_users"] == 1
    assert got[(day("2025-03-20"),)]["churned_users"] is None
    assert got[(day("2025-03-20"),)]["churn_rate"] is None
    assert set(got) == {(day(d),) for d in ["2025-03-01", "2025-03-02", "2025-03-08", "2025-03-09", "2025-03-20"]}


def test_late_event_impact_cutoff(spark):
    from featurepulse.operators.delivery import late_event_impact

    schema = "timestamp timestamp, feature_id string, latency_ms double, received_at timestamp"
    rows = [
        # Published: received before UTC midnight one day after 03-01 ended.
        (ts("2025-03-01T22:00:00Z"), "search", 10.0, ts("2025-03-02T23:59:59Z")),
        # Late: received exactly at that midnight, and later.
        (ts("2025-03-01T23:00:00Z"), "search", 30.0, ts("2025-03-03T00:00:00Z")),
        (ts("2025-03-01T23:30:00Z"), "search", float("nan"), ts("2025-03-09T00:00:00Z")),
        # All rows of this day and feature came late.
        (ts("2025-03-04T01:00:00Z"), "menu", 5.0, ts("2025-03-07T00:00:00Z")),
    ]
    got = by_key(late_event_impact(spark.createDataFrame(rows, schema)), "feature_id")
    s = got[("search",)]
    assert (s["published_events"], s["final_events"], s["late_events"]) == (1, 3, 2)
    assert (s["published_p50"], s["final_p50"]) == (10.0, 20.0)
    m = got[("menu",)]
    assert (m["published_events"], m["final_events"], m["late_events"]) == (0, 1, 1)
    assert m["published_p95"] is None and m["final_p95"] == 5.0
