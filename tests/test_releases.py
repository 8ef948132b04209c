"""Release health and the usage cube on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from featurepulse.operators.releases import release_error_rates, usage_cube

SCHEMA = "timestamp timestamp, user_id string, event string, feature_id string, app_version string, platform string"
LATE = dt.datetime(2026, 3, 5, 23, 59, tzinfo=dt.timezone.utc)
NEXT = dt.datetime(2026, 3, 6, 0, 0, tzinfo=dt.timezone.utc)


def events(spark):
    rows = [
        (LATE, "a", "error", None, "1", "ios"),
        (LATE, "a", "error", None, "1", "ios"),
        (LATE, "a", "view", "menu", "1", None),
        (LATE, "b", "Error", "menu", "1", "ios"),
        (LATE, None, "error", "menu", "1", "ios"),
        (NEXT, "a", "view", "menu", "1", "ios"),
        (NEXT, "b", "error", "menu", None, "ios"),
        (NEXT, None, "error", "menu", "2", "ios"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_error_users_count_once_per_day_and_version(spark):
    got = {(r.date.isoformat(), r.app_version): r[2:] for r in release_error_rates(events(spark)).collect()}
    assert got == {
        ("2026-03-05", "1"): (2, 1, 0.5),
        ("2026-03-06", "1"): (1, 0, 1.0),
        ("2026-03-06", None): (1, 1, 0.0),
    }


def test_cube_tells_missing_values_from_totals(spark):
    got = {r[:6]: r[6:] for r in usage_cube(events(spark)).collect()}
    assert got[True, True, True, None, None, None] == (8, 2)
    assert got[False, True, True, None, None, None] == (1, 1)
    assert got[True, False, True, None, None, None] == (1, 1)
    assert got[True, True, False, None, None, "menu"] == (6, 2)
    assert got[True, False, True, None, "2", None] == (1, 0)
    assert (True, True, False, None, None, None) not in got


def test_cube_levels_are_made_distinct_per_user_before_a_shuffle(spark):
    plan = usage_cube(events(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 3
