"""Report jobs: feature ranking, latency distribution and headline summary as tables.

The main input is either a daily metric table (it has date, feature_id and
events) or raw events; the columns decide which plan is built.  A separate,
optional events input feeds the latency distribution per feature.  Each output
is written as its own Parquet table below the output folder:

- ``feature_usage/``: (position, feature_id, events), most used first;
- ``summary/``: one row of headline figures;
- ``latency_by_feature/``: box-plot statistics per feature, when the events
  input is there and carries latency.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurepulse.operators import counts, latency, summaries
from featurepulse.sources.optional import optional_parquet
from featurepulse.sources.sinks import replace_folder

AGGREGATED_COLUMNS = {"date", "feature_id", "events"}


@dataclass
class ReportTables:
    feature_usage: DataFrame
    summary: DataFrame
    latency_by_feature: DataFrame | None


def is_aggregated(df: DataFrame) -> bool:
    """True when a table is a daily metric table rather than raw events."""
    return AGGREGATED_COLUMNS.issubset(df.columns)


def report_tables(main: DataFrame, events: DataFrame | None = None) -> ReportTables:
    """The report's tables as lazy DataFrames."""
    if is_aggregated(main):
        usage = counts.feature_usage_from_metrics(main)
        summary = summaries.metrics_summary(main)
    else:
        usage = counts.feature_usage_from_events(main)
        summary = summaries.raw_summary(main)
    box = None
    if events is not None and {"feature_id", "latency_ms"}.issubset(events.columns):
        box = latency.latency_box_stats(events)
    return ReportTables(counts.rank_features(usage), summary, box)


def _write(spark: SparkSession, df: DataFrame, path: str) -> None:
    replace_folder(spark, df, path, lambda w, p: w.parquet(p))


def write_reports(
    spark: SparkSession, main: DataFrame, out_dir: str, events_path: str | None = None
) -> ReportTables:
    """Build and write the report tables; returns them read back from ``out_dir``."""
    events = optional_parquet(spark, events_path)
    tables = report_tables(main, events)
    base = out_dir.rstrip("/")
    _write(spark, tables.feature_usage.orderBy("position"), f"{base}/feature_usage")
    _write(spark, tables.summary, f"{base}/summary")
    box = None
    if tables.latency_by_feature is not None:
        _write(spark, tables.latency_by_feature.orderBy("feature_id"), f"{base}/latency_by_feature")
        box = spark.read.parquet(f"{base}/latency_by_feature")
    return ReportTables(
        spark.read.parquet(f"{base}/feature_usage"), spark.read.parquet(f"{base}/summary"), box
    )
