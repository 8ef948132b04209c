"""Erasure, refresh and compaction of tables stored by day."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from featurepulse.functions.time import utc_date
from featurepulse.operators import metrics
from featurepulse.plans import upkeep
from featurepulse.sources import days
from tests.frames import assert_same_rows, norm, spark_rows

SCHEMA = "event_id long, timestamp timestamp, user_id string, feature_id string, latency_ms double, received_at timestamp"


def at(day: int, hour: int = 1, month: int = 3) -> datetime:
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


ROWS = [
    (1, at(1), "gone", "menu", 5.0, at(1)),
    (2, at(1), "ana", "menu", 7.0, at(1)),
    (2, at(1), "ana", "menu", 7.0, at(1)),
    (3, at(2), None, "menu", None, at(2)),
    (4, at(3), "Gone", "search", float("inf"), at(3)),
    (5, at(4), "gone", "lab", 1.0, at(4)),
    (6, at(20), "ana", "menu", 2.0, at(20)),
    (7, at(9, month=5), "bo", None, 2.0, at(9, month=5)),
    (8, at(9, month=5), "bo", "menu", 2.0, at(9, month=5)),
]


def files(path: str) -> dict[str, list[str]]:
    return {d: sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")) for d in os.listdir(path) if d.startswith("date=")}


@pytest.fixture()
def store(spark, tmp_out):
    events = spark.createDataFrame(ROWS, SCHEMA)
    upkeep.store_tables(events, f"{tmp_out}/events", f"{tmp_out}/metrics")
    return f"{tmp_out}/events", f"{tmp_out}/metrics"


def stored_metrics(spark, path):
    return spark_rows(days.read_days(spark, path, metrics.metric_schema()))


def expected_after_erasure(spark):
    return spark_rows(metrics.daily_metrics(spark.createDataFrame([r for r in ROWS if r[2] != "gone"], SCHEMA)))


def test_erasure_restates_only_days_in_reach(spark, store):
    events, stored = store
    users = spark.createDataFrame([("gone",), ("nobody",), (None,)], "user_id string")
    before = files(stored)
    upkeep.erase_users(spark, events, stored, users)
    assert_same_rows(stored_metrics(spark, stored), expected_after_erasure(spark))
    assert sorted(r.event_id for r in days.read_days(spark, events).collect()) == [2, 2, 3, 4, 6, 7, 8]
    after = files(stored)
    assert "date=2026-03-04" not in after
    assert after["date=2026-05-09"] == before["date=2026-05-09"]

    again = files(events), after
    assert upkeep.erase_users(spark, events, stored, users) == []
    assert (files(events), files(stored)) == again


def test_erasing_everyone_leaves_empty_tables(spark, store):
    events, stored = store
    users = spark.createDataFrame([("gone",), ("ana",), ("Gone",), ("bo",)], "user_id string")
    upkeep.erase_users(spark, events, stored, users)
    assert [r.event_id for r in days.read_days(spark, events).collect()] == [3]
    assert [r[:3] for r in stored_metrics(spark, stored)] == [("2026-03-02", "menu", 1)]


def test_a_run_that_dies_midway_is_finished_by_the_next(spark, store, monkeypatch):
    events, stored = store
    users = spark.createDataFrame([("gone",)], "user_id string")
    moves, real = [], days._move

    def dies_at_third(*args):
        moves.append(args)
        if len(moves) == 3:
            raise RuntimeError("executor and driver lost")
        real(*args)

    monkeypatch.setattr(days, "_move", dies_at_third)
    with pytest.raises(RuntimeError):
        upkeep.erase_users(spark, events, stored, users)
    monkeypatch.setattr(days, "_move", real)
    upkeep.erase_users(spark, events, stored, users)
    assert_same_rows(stored_metrics(spark, stored), expected_after_erasure(spark))


def test_a_run_that_dies_before_the_swap_changes_nothing(spark, store, monkeypatch):
    events, stored = store
    before = files(events), files(stored)
    monkeypatch.setattr(days, "swap_days", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError):
        upkeep.erase_users(spark, events, stored, spark.createDataFrame([("gone",)], "user_id string"))
    assert (files(events), files(stored)) == before


def test_refresh_marks_restated_rows_and_keeps_other_files(spark, store):
    events, stored = store
    late = (9, at(2), "new", "search", 3.0, at(10, month=5))
    everything = spark.createDataFrame([*ROWS, late], SCHEMA)
    before = files(stored)
    got = upkeep.refresh_metrics(spark, everything, stored, at(10, 0, month=5))
    marks = {(str(r.date), r.feature_id): r.change for r in got.collect()}
    assert marks == {
        ("2026-03-01", "menu"): "same",
        ("2026-03-02", "menu"): "changed",
        ("2026-03-02", "search"): "new",
        ("2026-03-03", "search"): "changed",
        ("2026-03-04", "lab"): "changed",
        ("2026-03-20", "menu"): "changed",
        ("2026-05-09", "menu"): "same",
    }
    assert_same_rows(stored_metrics(spark, stored), spark_rows(metrics.daily_metrics(everything)))
    after = files(stored)
    assert {d for d in after if after[d] == before.get(d)} == {"date=2026-03-01", "date=2026-05-09"}
    again = upkeep.refresh_metrics(spark, everything, stored, at(11, month=5))
    assert {r.change for r in again.collect()} == {"same"}
    assert files(stored) == after


def test_backfill_replaces_only_its_days(spark, store):
    _, stored = store
    before = files(stored)
    changed = spark.createDataFrame([r for r in ROWS if r[0] not in (4, 5)] + [(9, at(2), "new", "search", 3.0, at(2))], SCHEMA)
    upkeep.backfill_metrics(spark, changed, stored, at(2).date(), at(3).date())
    after = files(stored)
    assert {d for d in after if after[d] == before.get(d)} == set(before) - {"date=2026-03-02", "date=2026-03-03"}
    assert "date=2026-03-03" not in after
    expected = [r for r in spark_rows(metrics.daily_metrics(changed)) if r[0] == "2026-03-02"]
    assert_same_rows([r for r in stored_metrics(spark, stored) if r[0] == "2026-03-02"], expected)


def scattered_store(spark, path: str, loads: int = 5, rows: int = 400) -> list[tuple]:
    """Several appended files per day, and one day with a single file."""
    made = [(i, at(1 + i % 3, i % 24), f"{i * 7919 % 100003}-{i * 104729 % 1000003}") for i in range(rows)]
    made += made[:20]
    df = spark.createDataFrame(made, "event_id long, timestamp timestamp, note string").withColumn("date", utc_date("timestamp"))
    for i in range(loads):
        df.where(f"event_id % {loads} = {i}").repartition("date").write.mode("append").partitionBy("date").parquet(path)
    single = [(-1, at(9), None)]
    spark.createDataFrame(single, df.drop("date").schema).withColumn("date", utc_date("timestamp")).write.mode("append").partitionBy("date").parquet(path)
    return made + single


@pytest.mark.parametrize("target, most_files", [(1 << 27, 1), (3_500, 2)])
def test_compaction_keeps_every_row_and_finds_nothing_to_do_twice(spark, tmp_out, target, most_files):
    path = f"{tmp_out}/lake"
    made = scattered_store(spark, path)
    before = files(path)
    assert len(upkeep.compact_days(spark, path, "timestamp", target)) == 3
    after = files(path)
    assert max(map(len, after.values())) == most_files
    assert after["date=2026-03-09"] == before["date=2026-03-09"]
    stored = days.read_days(spark, path)
    assert_same_rows(spark_rows(stored.select("event_id", "timestamp", "note")), [tuple(norm(v) for v in r) for r in made])
    assert stored.where(stored.date != utc_date("timestamp")).isEmpty()
    assert upkeep.compact_days(spark, path, "timestamp", target) == []
    assert files(path) == after


def test_compaction_that_dies_before_its_swap_changes_nothing(spark, tmp_out, monkeypatch):
    path = f"{tmp_out}/lake"
    scattered_store(spark, path)
    before = files(path)
    monkeypatch.setattr(days, "swap_days", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError):
        upkeep.compact_days(spark, path, "timestamp")
    assert files(path) == before


def test_import_refuses_unreadable_timestamps(spark, tmp_out):
    text = spark.createDataFrame([(1, "2026-03-08T02:30:00.123456-05:00", "1e2"), (2, "2026-11-01T01:30:00Z", "slow")], "event_id long, timestamp string, latency_ms string")
    text.write.parquet(f"{tmp_out}/text")
    typed = spark.createDataFrame([(3, at(1), float("inf"), "x")], "event_id long, timestamp timestamp, latency_ms double, note string")
    typed.write.parquet(f"{tmp_out}/typed")
    rows = {r[0]: r[1:] for r in spark_rows(upkeep.import_events(spark, [f"{tmp_out}/text", f"{tmp_out}/typed"]))}
    assert rows == {
        1: ("2026-03-08T07:30:00.123456+00:00", 100.0, None),
        2: ("2026-11-01T01:30:00+00:00", None, None),
        3: ("2026-03-01T01:00:00+00:00", None, "x"),
    }
    text.selectExpr("event_id", "'yesterday' AS timestamp").write.parquet(f"{tmp_out}/bad")
    with pytest.raises(ValueError, match="could not be parsed"):
        upkeep.import_events(spark, [f"{tmp_out}/typed", f"{tmp_out}/bad"])


def shuffled(spark, job) -> int:
    """Number of shuffles that ``job`` makes."""
    def made() -> int:
        return spark.sparkContext._jsc.sc().newShuffleId()

    before = made()
    job()
    return made() - before - 1


def test_days_of_one_file_are_merged_by_a_task_each_without_a_shuffle(spark, tmp_out):
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumn("date", utc_date("timestamp"))
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("date").parquet(f"{tmp_out}/lake")
    merged = []
    # One shuffle adds up the sizes of each day's files and one puts the days in order, once before and once after.
    listing = shuffled(spark, lambda: upkeep.scattered_days(spark, f"{tmp_out}/lake", 128 << 20))
    assert shuffled(spark, lambda: merged.extend(upkeep.compact_days(spark, f"{tmp_out}/lake", "timestamp"))) == 2 * listing
    found = files(f"{tmp_out}/lake")
    assert len(merged) == len(found) == 6
    assert len({f.split("-")[1] for names in found.values() for f in names}) == 6
    assert days.read_days(spark, f"{tmp_out}/lake").count() == 2 * len(ROWS)


def test_erasure_shuffles_no_events_to_write_them(spark, store, monkeypatch):
    events, stored = store
    dealt, real = [], days.write_days
    monkeypatch.setattr(days, "write_days", lambda df, path, order: dealt.append(order) or real(df, path, order))
    upkeep.erase_users(spark, events, stored, spark.createDataFrame([("gone",)], "user_id string"))
    assert dealt == ["feature_id"]
