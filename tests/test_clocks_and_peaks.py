"""Event-time repair and concurrent users on rows made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from featurepulse.operators import sessions
from featurepulse.operators.delivery import repair_event_times, retried_receipts
from featurepulse.operators.sessions import peak_concurrent_users

NOON = datetime(2026, 3, 5, 12, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)


def utc(t):
    return t and t.astimezone(timezone.utc)


def test_wrong_clocks_take_the_first_receipt(spark):
    month = timedelta(days=30)
    rows = [
        # id, event time, receipt, expected time
        (1, NOON, NOON, NOON),
        (2, NOON + TICK, NOON, NOON),
        (3, NOON - month, NOON, NOON - month),
        (4, NOON - month - TICK, NOON, NOON),
        # A retry follows its first delivery, though its own receipt is credible.
        (5, NOON + TICK, NOON, NOON),
        (5, NOON + TICK, NOON + timedelta(hours=1), NOON),
        (6, NOON - month, NOON, NOON - month),
        (6, NOON - month, NOON + TICK, NOON - month),
        # Another event with a used id, and rows without an id, time or receipt.
        (5, NOON, NOON + TICK, NOON),
        (None, NOON + TICK, NOON, NOON),
        (None, NOON + TICK, NOON + month, NOON),
        (7, None, NOON, None),
        (8, NOON, None, NOON),
    ]
    events = spark.createDataFrame([(i, t, r, str(e)) for i, t, r, e in rows], "event_id long, timestamp timestamp, received_at timestamp, context string")
    fixed = repair_event_times(events, retried_receipts(events))
    assert fixed.columns == [*events.columns, "repaired"]
    got = sorted((str(r.event_id), str(utc(r.received_at)), str(utc(r.timestamp)), r.context, r.repaired) for r in fixed.collect())
    assert got == sorted((str(i), str(r), str(e), str(e), t != e) for i, t, r, e in rows)
    again = fixed.drop("repaired")
    assert repair_event_times(again, retried_receipts(again)).where("repaired").count() == 0


def test_peaks_equal_a_count_at_every_start(spark):
    rng = random.Random(4)
    rows = []
    for user in [*"abcdefgh", " ", None]:
        at = datetime(1969, 12, 31, 20, tzinfo=timezone.utc) if user == "a" else NOON
        for _ in range(150):
            at += rng.choice([timedelta(0), TICK, timedelta(minutes=10), timedelta(minutes=30), timedelta(minutes=30) + TICK, timedelta(hours=2)])
            rows.append((user, at))
    sessions = defaultdict(list)
    for user, at in sorted((r for r in rows if r[0]), key=lambda r: r[1]):
        own = sessions[user]
        if own and at - own[-1][1] <= timedelta(minutes=30):
            own[-1][1] = at
        else:
            own.append([at, at])
    spans = [s for own in sessions.values() for s in own]
    instants = {a for a, _ in spans}
    for a, b in spans:
        day = a.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)
        while day <= b:
            instants.add(day)
            day += timedelta(days=1)
    expected = {}
    for at in sorted(instants):
        users = sum(a <= at <= b for a, b in spans)
        if users > expected.get(at.date(), (0,))[0]:
            expected[at.date()] = (users, at)
    events = spark.createDataFrame([(*r, None) for r in rows + rows[::3]], "user_id string, timestamp timestamp, feature_id string")
    got = {r.date: (r.peak_users, utc(r.peak_at)) for r in peak_concurrent_users(events).collect()}
    assert got == expected
    assert max(users for users, _ in expected.values()) > 3
    assert peak_concurrent_users(events.where("false")).count() == 0


def test_sessions_are_dealt_to_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 2)
    events = spark.range(60).selectExpr("concat('u', id % 20) AS user_id", "timestamp_seconds(id * 1000) AS timestamp", "'f' AS feature_id")
    marked = sessions.segment_rows(events, events.count())
    assert marked.rdd.getNumPartitions() == 30
    assert sessions.sessionize_events(events).agg(F.sum("events")).first()[0] == 60
