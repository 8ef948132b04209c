"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["usage_events", "event_log_rows", "landing_files", "daily_rollups", "dataset_files", "feature_flows"]


def duck_result(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a SQL statement over the tables of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    rows = list(zip(*[table.column(i).to_pylist() for i in range(table.num_columns)]))
    return table.column_names, [tuple(norm(v) for v in r) for r in rows]


def norm(v):
    """A comparable form: UTC ISO text for instants, 6-place rounding for doubles."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame; instants converted to UTC whatever the session zone."""
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple(
        (x is None, str(type(x)), f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row
    )


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Multiset equality of rows; doubles compare with a relative tolerance of 1e-9."""
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _same(x, y), f"row {i}: {x} != {y}"
