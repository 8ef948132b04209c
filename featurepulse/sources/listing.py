"""Listing the files of a dataset folder as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, modification_time) of every file below ``root``.

    Uses the binary-file source for its distributed listing; only metadata
    columns are selected, so file contents are never read.  The source skips
    hidden and bookkeeping files on its own.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length"),
            F.col("modificationTime").alias("modification_time"),
        )
    )
