"""Writers that replace an output folder only once the new content is complete.

A plain ``mode("overwrite")`` deletes the old files before the new ones are
written, so a job that fails midway leaves nothing.  Here new content is
written to a fresh sibling folder first; only after that write has committed
is the old folder moved aside and the new one moved into place, both by
renames on the same file system.  Readers of the folder never see a mix of old
and new files.

The moved-aside content is kept in a hidden sibling folder
``.<name>.replaced-<token>`` so that a bad run can be rolled back by a rename;
removing old copies is left to the lake's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Give a session setting another value for a while."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as INT64 microseconds of the UTC instant."""
    return setting(spark, TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS")


def replace_folder(
    spark: SparkSession, df: DataFrame, path: str, write: Callable[[DataFrameWriter, str], None]
) -> str:
    """Write ``df`` with ``write(writer, folder)`` and swap the result into ``path``."""
    fs, target, jvm = _fs_and_path(spark, path)
    token = uuid.uuid4().hex
    parent = target.getParent()
    staging = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.staging-{token}")
    with micros_timestamps(spark):
        write(df.write.mode("errorifexists"), staging.toString())
    replaced = None
    if fs.exists(target):
        replaced = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.replaced-{token}")
        if not fs.rename(target, replaced):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(staging, target):
        if replaced is not None:
            fs.rename(replaced, target)
        raise OSError(f"could not move new content into {path}")
    return path


def write_events_parquet(spark: SparkSession, events: DataFrame, path: str, codec: str = "zstd") -> str:
    """Replace the folder ``path`` with ``events`` as Parquet (zstd by default)."""
    return replace_folder(
        spark, events, path, lambda w, p: w.option("compression", codec).parquet(p)
    )


def write_metrics_parquet(spark: SparkSession, metrics: DataFrame, path: str) -> str:
    """Replace ``path`` with daily metrics stored in (date, feature_id) order, default codec."""
    ordered = metrics.orderBy("date", "feature_id")
    return replace_folder(spark, ordered, path, lambda w, p: w.parquet(p))


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_events_csv(spark: SparkSession, events: DataFrame, path: str, rows_per_file: int = 250_000) -> str:
    """Replace ``path`` with headered CSV files, columns in table order.

    Fields holding commas, quotes or line breaks are quoted with doubled
    quotes inside; leading and trailing spaces are kept; null is an empty
    field and an empty string a quoted empty field; timestamps carry their
    UTC offset to the microsecond.  A file that may hold line breaks in fields is
    read by one task, so none gets more than ``rows_per_file`` rows.
    """
    return replace_folder(spark, events, path, lambda w, p: w.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(p))


def read_events_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_events_csv`, binding columns by header name."""
    return (
        spark.read.options(**CSV_OPTIONS)
        # A quoted empty field is an empty string.  An unquoted one is null: it reads as a character that no
        # text holds, so that the two stay apart.
        .option("emptyValue", "")
        .option("nullValue", "\ufdd0")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
