"""Daily metric jobs: compute, write, backfill and merge into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.operators import metrics, rollups
from featurepulse.session import scratch_path
from featurepulse.sources.sinks import replace_folder, write_metrics_parquet


def run_daily_metrics(
    spark: SparkSession, events: DataFrame, out_path: str, window_days: int = 30
) -> str:
    """Validate event times, compute daily metrics and write them in (date, feature_id) order."""
    metrics.require_parsed_timestamps(events)
    return write_metrics_parquet(spark, metrics.daily_metrics(events, window_days), out_path)


def run_backfill(
    spark: SparkSession,
    events: DataFrame,
    out_path: str,
    first: str,
    last: str,
    window_days: int = 30,
    existing: DataFrame | None = None,
) -> str:
    """Recompute metrics for dates in [first, last] and replace only those dates.

    Rows of ``existing`` (the metrics table as it stands, if any) outside the
    range are kept as they are; rolling users on the first days still count
    activity before the range.
    """
    metrics.require_parsed_timestamps(events)
    fresh = metrics.metrics_for_dates(events, first, last, window_days)
    if existing is not None:
        lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
        outside = existing.where((F.col("date") < lo) | (F.col("date") > hi))
        fresh = outside.select(*fresh.columns).unionByName(fresh)
    return write_metrics_parquet(spark, fresh, out_path)


def upsert_into_rollups(
    spark: SparkSession,
    events: DataFrame,
    rollup_table: DataFrame,
    out_path: str,
    window_days: int = 30,
) -> str:
    """Merge freshly computed metrics into the rollup table and write the result.

    The new table is written completely before it replaces ``out_path``, so
    a failed run leaves the old table readable.  ``rollup_table`` may be read
    from ``out_path`` itself.
    """
    # The merge reads the fresh metrics twice, so they are computed once and read back.
    fresh = spark.read.parquet(run_daily_metrics(spark, events, scratch_path(spark, "fresh-metrics"), window_days))
    merged = rollups.merge_metrics(rollup_table, fresh)
    return replace_folder(spark, merged, out_path, lambda w, p: w.parquet(p))
