"""Changelog tables: per-micro-batch outputs that replay safely.

A streaming query's ``foreachBatch`` writes the rows a micro-batch produced
into the partition ``batch_id=<id>`` of a Parquet table, replacing only that
partition.  If a batch is replayed after a failure, it rewrites the same
partition with the same rows, so the table never holds a batch twice.

Readers either take every row (append-only outputs) or, for keyed results
that later batches update, the row of the latest batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace partition ``batch_id`` (and only it) of the table at ``path`` with ``df``."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), BATCH_COLUMN)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A batch without rows leaves a folder without partitions, which has no columns to read.
    return fs.exists(hpath) and any("=" in s.getPath().getName() for s in fs.listStatus(hpath))


def read_all(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Every row of an append-only changelog, without the batch column."""
    if not _exists(spark, path):
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the batches before ``batch_id``, so that a replayed batch does not see itself."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The latest version of each keyed row of a changelog, or the one that held ``before`` some batch."""
    if not _exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
