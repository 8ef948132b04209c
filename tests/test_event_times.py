"""Event tables whose timestamps other tools wrote in other forms."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurepulse.operators.metrics import metrics_for_dates
from featurepulse.plans import warehouse
from featurepulse.sources.tables import usage_events

# Around midnight UTC, and in the hour that New York skips in spring.
TIMES = [datetime(2026, 3, 7, 23, 59, 59, 999999), datetime(2026, 3, 8, 0, 0), datetime(2026, 3, 8, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 5)]
FORMS = {
    "microseconds": pa.timestamp("us", "UTC"),
    "nanoseconds": pa.timestamp("ns", "UTC"),
    "without zone": pa.timestamp("us"),
    "nanoseconds without zone": pa.timestamp("ns"),
    "text": pa.string(),
}


@pytest.mark.parametrize("form", FORMS)
def test_daily_metrics_do_not_depend_on_the_form(spark, tmp_path, form):
    times = [t.isoformat() + "Z" for t in TIMES] if form == "text" else TIMES
    table = pa.table(
        {
            "timestamp": pa.array(times, FORMS[form]),
            "user_id": ["u1", "u2", "u1", "u3"],
            "feature_id": ["f"] * 4,
            "latency_ms": [1.0, 2.0, 4.0, 8.0],
        }
    )
    pq.write_table(table, tmp_path / "usage_events.parquet", version="2.6")
    rows = warehouse.daily_metrics(spark, str(tmp_path)).orderBy("date").collect()
    assert [(str(r.date), r.p50) for r in rows] == [("1969-12-31", 8.0), ("2026-03-07", 1.0), ("2026-03-08", 3.0)]


def test_date_range_filters_the_scan(spark, small_dir, capsys):
    metrics_for_dates(usage_events(spark, small_dir), "2026-03-08", "2026-03-09", window_days=2).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(timestamp," in p and "LessThan(timestamp," in p for p in pushed)
