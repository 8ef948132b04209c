"""Events exported as CSV."""

from __future__ import annotations

import os

from featurepulse.sources.sinks import read_events_csv, write_events_csv


def test_export_is_cut_into_files_that_one_task_can_read(spark, tmp_out):
    events = spark.createDataFrame([(i, f"line\n{i}") for i in range(10)], "event_id long, context string").coalesce(1)
    path = write_events_csv(spark, events, os.path.join(tmp_out, "csv"), rows_per_file=3)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 4
    assert sorted(read_events_csv(spark, path, events.schema).collect()) == sorted(events.collect())
