"""Feature-transition scores against a direct pandas / numpy computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurepulse.operators.graph import feature_transition_rank
from featurepulse.operators.sessions import feature_transitions
from featurepulse.sources.tables import usage_events


def brute_force_edges(pdf: pd.DataFrame) -> dict[tuple[str, str], int]:
    rows = pdf[pdf.user_id.notna()].copy()
    edges: dict[tuple[str, str], int] = {}
    for _, g in rows.sort_values(["user_id", "us"], kind="stable").groupby("user_id", sort=False):
        us = g.us.to_numpy()
        session = np.cumsum(np.r_[1, (np.diff(us) > 30 * 60 * 1_000_000).astype(int)])
        g = g.assign(session=session)
        for _, s in g[g.feature_id.notna()].groupby("session"):
            feats = s.sort_values(["us", "feature_id"]).feature_id.tolist()
            for a, b in zip(feats, feats[1:]):
                if a != b:
                    edges[(a, b)] = edges.get((a, b), 0) + 1
    return edges


def brute_force_scores(nodes: list[str], edges: dict[tuple[str, str], int], d=0.85):
    idx = {f: i for i, f in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    # score = (1-d)/n + d * M score  ->  (I - d M) score = (1-d)/n
    s = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, s))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_transitions_and_scores(spark, request, folder):
    base = request.getfixturevalue(folder)
    events = usage_events(spark, base)
    # Microseconds since the epoch, so local wall-clock shifts cannot creep in.
    pdf = events.select("user_id", F.unix_micros("timestamp").alias("us"), "feature_id").toPandas()
    expected_edges = brute_force_edges(pdf)
    got_edges = {(r.src, r.dst): r.weight for r in feature_transitions(events).collect()}
    assert got_edges == expected_edges

    nodes = sorted(pdf.feature_id.dropna().unique())
    expected = brute_force_scores(nodes, expected_edges)
    got = {r.feature_id: r.score for r in feature_transition_rank(events).collect()}
    assert set(got) == set(expected)
    for f in nodes:
        assert got[f] == pytest.approx(expected[f], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
