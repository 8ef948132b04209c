"""Reading the named tables of a warehouse folder.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Scans are lazy;
Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.functions.time import parse_event_time

USAGE_EVENTS = "usage_events"
EVENT_LOG_ROWS = "event_log_rows"
LANDING_FILES = "landing_files"
DAILY_ROLLUPS = "daily_rollups"
DATASET_FILES = "dataset_files"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def with_instants(events: DataFrame, column: str = "timestamp") -> DataFrame:
    """``events`` with ``column`` as instants, whatever form another tool wrote.

    Text is read as ISO-8601, time without a zone as UTC, whole numbers as
    nanoseconds since the epoch; digits below a microsecond are dropped.
    Instants stay as they are, and filters on them reach the scan.
    """
    kind, c = events.schema[column].dataType.typeName(), F.col(column)
    if kind in ("string", "timestamp_ntz"):
        return events.withColumn(column, parse_event_time(c.cast("string")))
    if kind == "long":
        return events.withColumn(column, F.timestamp_micros(F.call_function("div", c - F.pmod(c, F.lit(1000)), F.lit(1000))))
    return events


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """An event table as stored; timestamps in nanoseconds are whole numbers."""
    # Spark has no nanosecond type: without this setting it refuses such files, with it they are whole numbers.
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark.read.parquet(path)


def usage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed usage events: one row per delivered event, repeats included."""
    return with_instants(read_events(spark, table_path(base_dir, USAGE_EVENTS)))


def event_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed CSV rows with every field as text, one row per data line."""
    return read_table(spark, base_dir, EVENT_LOG_ROWS)


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed CSV file with its header line and arrival time."""
    return read_table(spark, base_dir, LANDING_FILES)


def daily_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metric rows archived by earlier runs, as stored."""
    return read_table(spark, base_dir, DAILY_ROLLUPS)


def dataset_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """A listing of the data lake's files: path, length, modification time."""
    return read_table(spark, base_dir, DATASET_FILES)
