"""Funnels and co-usage against plain Python over small made-up sessions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from featurepulse.operators import flows

START = datetime(2026, 3, 2, 9, 50, tzinfo=timezone.utc)
FLOWS = [
    (1, "there and back", ["a", "b", "a"]),
    (2, "twice", ["a", "a"]),
    (3, "broken", ["b", None, "a"]),
    (4, "empty", []),
    (5, "unused", ["zz", "a"]),
    (6, "long", ["a", "b", "c", "d", "a", "b"]),
]


def made_up_rows(seed: int = 3) -> list[tuple]:
    """Many rows at equal times, repeated rows, null users and features, and one very busy user."""
    rng = random.Random(seed)
    rows = []
    for user in ["u1", "u2", "u3", "U1", None, " "]:
        at = START
        for _ in range(60):
            at += timedelta(minutes=rng.choice([0, 0, 1, 5, 29, 30, 31]))
            rows.append((user, at, rng.choice(["a", "b", "c", "d", "A", None])))
    at = START
    for _ in range(3000):
        at += timedelta(seconds=rng.choice([0, 1, 9]))
        rows.append(("busy", at, rng.choice("abcd")))
    return rows + rows[:50]


def sessions_of(rows) -> list[tuple[str, list]]:
    by_user = defaultdict(list)
    for user, at, feature in rows:
        if user is not None:
            by_user[user].append((at, feature))
    out = []
    for user, found in by_user.items():
        found.sort(key=lambda r: r[0])
        for i, row in enumerate(found):
            if i == 0 or row[0] - found[i - 1][0] > timedelta(minutes=30):
                out.append((user, []))
            out[-1][1].append(row)
    return out


@pytest.fixture(scope="module")
def spread(spark):
    """Keeps small shuffles in eight partitions, and batches small."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def events(spread):
    return spread.createDataFrame(made_up_rows(), "user_id string, timestamp timestamp, feature_id string").repartition(5)


@pytest.mark.parametrize(("per_pass", "busy_rows", "chunk_rows"), [(2, 0, 1), (1000, 0, 1), (2, 1000, 50), (1000, 1000, 1000), (1000, 10_000, 8)])
def test_funnel_matches_a_walk_through_each_session(spread, events, monkeypatch, per_pass, busy_rows, chunk_rows):
    monkeypatch.setattr(flows, "FLOWS_PER_PASS", per_pass)
    monkeypatch.setattr(flows, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(flows, "CHUNK_ROWS", chunk_rows)
    users = defaultdict(set)
    for user, rows in sessions_of(made_up_rows()):
        for flow, _, features in FLOWS:
            step, last = 0, None
            for at, feature in rows:
                if step < len(features) and feature is not None and feature == features[step] and (last is None or at > last):
                    step, last = step + 1, at
                    users[flow, step].add(user)
    expected = {}
    for flow, name, features in FLOWS:
        for step, feature in enumerate(features, 1):
            n, before = len(users[flow, step]), len(users[flow, step - 1])
            expected[flow, step] = (name, feature, n, n / before if before else None)
    table = spread.createDataFrame(FLOWS, "flow_id long, name string, features array<string>")
    got = flows.session_funnel(events, table).collect()
    assert {(r.flow_id, r.step): tuple(r[2:]) for r in got} == expected
    assert len(got) == len(expected)


def test_funnel_of_no_flows_is_empty(spread, events):
    table = spread.createDataFrame([], "flow_id long, name string, features array<string>")
    assert flows.session_funnel(events, table).isEmpty()


@pytest.mark.parametrize("block", [2, 128])
def test_co_usage_counts_each_pair_once_per_session(events, monkeypatch, block):
    monkeypatch.setattr(flows, "SET_BLOCK", block)
    single, both, total = Counter(), Counter(), 0
    for _, rows in sessions_of(made_up_rows()):
        used = sorted({f for _, f in rows if f is not None})
        total += bool(used)
        single.update(used)
        both.update(combinations(used, 2))
    got = flows.feature_co_usage(events).collect()
    assert {(r.feature_a, r.feature_b): r.sessions_both for r in got} == dict(both)
    for r in got:
        assert (r.sessions_a, r.sessions_b) == (single[r.feature_a], single[r.feature_b])
        assert r.lift == pytest.approx(r.sessions_both * total / (r.sessions_a * r.sessions_b))
