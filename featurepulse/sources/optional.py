"""Optional inputs that a job can do without."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession


def optional_parquet(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a Parquet input if it is there; otherwise warn and return None.

    A missing path or a file whose footer cannot be read is skipped with a
    warning.  Corruption found later, while scanning row groups, still fails
    the job that reads the data.
    """
    if not path:
        return None
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the files and reads a footer
        return df
    except Exception as exc:
        warnings.warn(f"skipping optional input {path}: {str(exc).splitlines()[0]}", stacklevel=2)
        return None
