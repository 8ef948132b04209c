"""Named queries over a warehouse folder.

Each function takes a SparkSession and the folder holding the tables
(``usage_events.parquet``, ``daily_rollups.parquet`` ...) and returns a
DataFrame.  Most are lazy; those that write tables run at once and return what
they wrote.  They are thin: the work lives in :mod:`featurepulse.operators`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.functions.time import utc_date
from featurepulse.operators import (
    activity,
    approx,
    counts,
    delivery,
    enrich,
    flows,
    graph,
    latency,
    metrics,
    models,
    releases,
    rollups,
    sessions,
    storage,
    summaries,
    validation,
)
from featurepulse.plans import daily, ingest, reports, stores, upkeep
from featurepulse.session import scratch_path
from featurepulse.sources import days, sinks, tables
from featurepulse.sources.optional import optional_parquet


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.usage_events(spark, base_dir)


def _rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.daily_rollups(spark, base_dir)


# --- daily metrics and their parts -------------------------------------------------


def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics of all events, written as Parquet to a fresh folder and read back."""
    out = scratch_path(spark, "daily-metrics")
    return spark.read.parquet(daily.run_daily_metrics(spark, _events(spark, base_dir), out, 30))


def metrics_without_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metrics_without_latency(_events(spark, base_dir), 30)


def daily_feature_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.daily_feature_events(_events(spark, base_dir))


def daily_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.daily_latency_percentiles(_events(spark, base_dir))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_active_users(_events(spark, base_dir))


def active_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.active_user_days(_events(spark, base_dir))


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.rolling_active_users(_events(spark, base_dir), 30)


def rolling_active_users_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.rolling_active_users(_events(spark, base_dir), 7)


def utc_day_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return events.select("event_id", "timestamp", utc_date("timestamp").alias("date"))


# --- feature usage and ranking ---------------------------------------------------


def feature_usage_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.feature_usage_from_events(_events(spark, base_dir))


def feature_usage_from_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.feature_usage_from_metrics(_rollups(spark, base_dir))


def feature_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.feature_ranking(_events(spark, base_dir))


def hourly_feature_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.hourly_feature_events(_events(spark, base_dir))


def event_mix_by_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.event_mix_by_feature(_events(spark, base_dir))


def feature_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.feature_adoption(_events(spark, base_dir))


def top_users_by_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.top_users_by_events(_events(spark, base_dir), 20)


# --- latency ---------------------------------------------------------------------


def latency_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_box_stats(_events(spark, base_dir))


def valid_latency_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.valid_latency_events(_events(spark, base_dir))


def latency_percentiles_by_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_percentiles_by_feature(_events(spark, base_dir))


def latency_percentiles_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_percentiles_by_version(_events(spark, base_dir))


def platform_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_percentiles_by_platform(_events(spark, base_dir))


def latency_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_trend(_events(spark, base_dir))


def latency_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_anomaly_days(_events(spark, base_dir))


def approx_daily_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.approx_daily_latency_percentiles(_events(spark, base_dir))


# --- activity --------------------------------------------------------------------


def feature_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.feature_daily_active_users(_events(spark, base_dir))


def feature_rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.feature_rolling_active_users(_events(spark, base_dir), 30)


def stickiness_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.stickiness_ratio(_events(spark, base_dir), 30)


def weekly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.weekly_active_users(_events(spark, base_dir))


def monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.monthly_active_users(_events(spark, base_dir))


def new_and_returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.new_and_returning_users(_events(spark, base_dir))


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(_events(spark, base_dir))


# --- summaries of stored metrics and raw events ----------------------------------


def metrics_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.metrics_totals(_rollups(spark, base_dir))


def dau_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.dau_summary(_rollups(spark, base_dir))


def latest_mau(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.latest_mau(_rollups(spark, base_dir))


def mean_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.mean_latency_percentiles(_rollups(spark, base_dir))


def raw_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.raw_summary(_events(spark, base_dir))


# --- deliveries ------------------------------------------------------------------


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.dedup_events(_events(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.duplicate_deliveries(_events(spark, base_dir))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.late_arrival_profile(_events(spark, base_dir))


def late_event_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.late_event_impact(_events(spark, base_dir))


def events_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.events_by_time(_events(spark, base_dir))


# --- landed files: validation and ingest -------------------------------------------


def _landed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.event_log_rows(spark, base_dir), tables.landing_files(spark, base_dir)


def required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.required_columns(tables.landing_files(spark, base_dir))


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.normalize_timestamps(tables.event_log_rows(spark, base_dir))


def coerce_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.coerce_latency(tables.event_log_rows(spark, base_dir))


def timestamp_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.timestamp_validation(tables.event_log_rows(spark, base_dir))


def identifier_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.identifier_validation(tables.event_log_rows(spark, base_dir))


def ingest_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, files = _landed(spark, base_dir)
    return validation.ingest_rejections(rows, files)


def ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and read the written events back."""
    rows, files = _landed(spark, base_dir)
    out = scratch_path(spark, "ingest")
    result = ingest.run_ingest(spark, rows, files, f"{out}/events", f"{out}/rejected")
    return spark.read.parquet(result.events_path)


# --- sessions and navigation -----------------------------------------------------


def sessionize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.sessionize_events(_events(spark, base_dir))


def feature_transition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.feature_transition_rank(_events(spark, base_dir))


# --- report jobs -------------------------------------------------------------------


def report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports over the daily metrics of the events, written to a fresh folder; the summary row."""
    events = _events(spark, base_dir)
    out = scratch_path(spark, "report")
    metrics_path = daily.run_daily_metrics(spark, events, f"{out}/daily_metrics")
    written = reports.write_reports(
        spark, spark.read.parquet(metrics_path), f"{out}/reports", tables.table_path(base_dir, tables.USAGE_EVENTS)
    )
    return written.summary


def rollup_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports over the archived rollup table as stored; the summary row."""
    out = scratch_path(spark, "rollup-report")
    return reports.write_reports(spark, _rollups(spark, base_dir), out).summary


def raw_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports straight from raw events; the summary row."""
    path = tables.table_path(base_dir, tables.USAGE_EVENTS)
    out = scratch_path(spark, "raw-report")
    return reports.write_reports(spark, _events(spark, base_dir), out, path).summary


def csv_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows -> ingest -> daily metrics -> reports; the summary row."""
    rows, files = _landed(spark, base_dir)
    out = scratch_path(spark, "csv-to-report")
    result = ingest.run_ingest(spark, rows, files, f"{out}/events", f"{out}/rejected")
    events = spark.read.parquet(result.events_path)
    metrics_path = daily.run_daily_metrics(spark, events, f"{out}/daily_metrics")
    written = reports.write_reports(
        spark, spark.read.parquet(metrics_path), f"{out}/reports", result.events_path
    )
    return written.summary


def optional_events_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events table read as an optional report input (present here)."""
    return optional_parquet(spark, tables.table_path(base_dir, tables.USAGE_EVENTS))


# --- sinks -------------------------------------------------------------------------


def events_parquet_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scratch_path(spark, "events-parquet")
    return spark.read.parquet(sinks.write_events_parquet(spark, _events(spark, base_dir), out))


def metrics_parquet_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scratch_path(spark, "metrics-parquet")
    return spark.read.parquet(daily.run_daily_metrics(spark, _events(spark, base_dir), out))


def events_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    out = scratch_path(spark, "events-csv")
    return sinks.read_events_csv(spark, sinks.write_events_csv(spark, events, out), events.schema)


# --- rollup archive ----------------------------------------------------------------


def rollup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.rollup_conflicts(_rollups(spark, base_dir))


def reconcile_rollups_with_events(spark: SparkSession, base_dir: str) -> DataFrame:
    computed = counts.daily_feature_events(_events(spark, base_dir))
    return rollups.reconcile_counts(_rollups(spark, base_dir), computed)


def daily_metrics_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge recomputed metrics into a copy of the rollup table in a fresh folder."""
    out = scratch_path(spark, "rollups")
    path = daily.upsert_into_rollups(spark, _events(spark, base_dir), _rollups(spark, base_dir), out)
    return spark.read.parquet(path)


def backfill_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics for April 2026 only, written as a backfill into a fresh metrics folder."""
    out = scratch_path(spark, "backfill")
    path = daily.run_backfill(spark, _events(spark, base_dir), out, "2026-04-01", "2026-04-30")
    return spark.read.parquet(path)


# --- storage -----------------------------------------------------------------------


def storage_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return storage.storage_footprint(tables.dataset_files(spark, base_dir))


def storage_footprint_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    return storage.storage_footprint_by_partition(tables.dataset_files(spark, base_dir))


# --- enrichment, approximations and models ------------------------------------------


def latency_enrichment(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Events with synthetic latency, written to a fresh folder and read back."""
    out = scratch_path(spark, "enriched-events")
    return spark.read.parquet(sinks.write_events_parquet(spark, enrich.enrich_latency(_events(spark, base_dir), seed), out))


def latency_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.latency_model_fit(_events(spark, base_dir))


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_events(spark, base_dir))


def approx_rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_rolling_active_users(_events(spark, base_dir), 30)


def approx_feature_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_feature_distinct_users(_events(spark, base_dir))


def sampled_feature_usage(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    return approx.sampled_feature_usage(_events(spark, base_dir), seed)


def heavy_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_users(_events(spark, base_dir), 0.01)


def dau_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.dau_forecast(_events(spark, base_dir))


def user_usage_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.user_usage_segments(_events(spark, base_dir))


def user_churn_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.user_churn_days(_events(spark, base_dir))


def version_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.version_adoption(_events(spark, base_dir))


def release_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return releases.release_error_rates(_events(spark, base_dir))


def usage_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return releases.usage_cube(_events(spark, base_dir))


def feature_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.feature_retention_cohorts(_events(spark, base_dir))


def csv_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the landed CSV files that pass all checks, written to a fresh folder and read back."""
    out = scratch_path(spark, "csv-ingest")
    files = tables.read_table(spark, base_dir, "landed_csv_files")
    return spark.read.parquet(ingest.run_csv_ingest(spark, files, f"{out}/events", f"{out}/refused").events_path)


def event_time_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """All events, with the times of devices whose clock is wrong by the receipt replaced by it."""
    events, out = _events(spark, base_dir), scratch_path(spark, "retried-events")
    delivery.retried_receipts(events).write.parquet(out)
    return delivery.repair_event_times(events, spark.read.parquet(out))


# --- upkeep of stored events and metrics ---------------------------------------------


def user_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily metrics after the monitoring account and three odd ids were erased from the stored events."""
    out = scratch_path(spark, "erasure")
    upkeep.store_tables(_events(spark, base_dir), f"{out}/events", f"{out}/daily_metrics")
    users = spark.createDataFrame([("svc-canary-01",), ("007",), ("null",), (" ",)], "user_id string")
    upkeep.erase_users(spark, f"{out}/events", f"{out}/daily_metrics", users)
    return days.read_days(spark, f"{out}/daily_metrics", metrics.metric_schema())


def incremental_metrics_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics stored before 2026-05-25 UTC, brought up to date with all events received since."""
    events, since = _events(spark, base_dir), datetime(2026, 5, 25, tzinfo=timezone.utc)
    out = scratch_path(spark, "metrics-refresh")
    known = events.where(F.col("received_at") < F.lit(since))
    days.write_days(metrics.daily_metrics(known), f"{out}/daily_metrics", "feature_id")
    return upkeep.refresh_metrics(spark, events, f"{out}/daily_metrics", since)


# --- what happens within sessions -------------------------------------------------------


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return flows.session_funnel(_events(spark, base_dir), tables.read_table(spark, base_dir, "feature_flows"))


def feature_co_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return flows.feature_co_usage(_events(spark, base_dir))


def peak_concurrent_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.peak_concurrent_users(_events(spark, base_dir))


# --- questions answered from compact daily tables -----------------------------------------


def active_users_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users of every period, per feature and overall, from a stored activity table."""
    out = scratch_path(spark, "activity")
    stores.store_days(spark, stores.activity(_events(spark, base_dir)), out)
    return stores.users_by_period(days.read_days(spark, out, stores.ACTIVITY))


def latency_summary_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly latency percentiles per release and feature, from stored daily summaries."""
    out = scratch_path(spark, "latency-summaries")
    stores.store_days(spark, stores.latency_summaries(_events(spark, base_dir)), out)
    return stores.weekly_latency(days.read_days(spark, out, stores.SUMMARIES))
