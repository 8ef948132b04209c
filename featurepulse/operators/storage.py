"""Storage footprint of the lake from a file listing.

A listing is a table of (path, length, modification_time), for example the
output of :func:`featurepulse.sources.listing.list_files`.  Hidden and
bookkeeping files do not count: a file counts only when no path component
below its dataset root starts with '_' or '.', which leaves out ``_SUCCESS``
markers, ``_temporary/`` attempt files and ``.crc`` checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepulse.functions.sizes import readable_bytes

CSV_ROOT = "/lake/landing/events_csv/"
PARQUET_ROOT = "/lake/warehouse/events/"
METRICS_ROOT = "/lake/warehouse/daily_metrics/"
DATASET_ROOTS = [CSV_ROOT, PARQUET_ROOT, METRICS_ROOT]


def _root(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def under(path: Column, root: str) -> Column:
    return path.startswith(_root(root))


def counted_under(path: Column, root: str) -> Column:
    """True for a visible data file below ``root``."""
    rel = F.substring(path, len(_root(root)) + 1, 1 << 30)
    hidden = rel.rlike(r"(^|/)[_.]")
    return under(path, root) & ~hidden


def storage_footprint_of(listing: DataFrame, csv_root: str = CSV_ROOT, parquet_root: str = PARQUET_ROOT) -> DataFrame:
    """(csv_exists, parquet_exists, csv_bytes, parquet_bytes, csv_size, parquet_size, ratio).

    One aggregate over the listing.  ratio = parquet / csv bytes, positive
    infinity when the CSV dataset holds no bytes.
    """
    path, length = F.col("path"), F.col("length")
    sums = listing.agg(
        F.max(under(path, csv_root)).alias("csv_exists"),
        F.max(under(path, parquet_root)).alias("parquet_exists"),
        F.coalesce(F.sum(F.when(counted_under(path, csv_root), length)), F.lit(0)).cast("bigint").alias("csv_bytes"),
        F.coalesce(F.sum(F.when(counted_under(path, parquet_root), length)), F.lit(0))
        .cast("bigint")
        .alias("parquet_bytes"),
    )
    csv_b, pq_b = F.col("csv_bytes"), F.col("parquet_bytes")
    return sums.select(
        F.coalesce("csv_exists", F.lit(False)).alias("csv_exists"),
        F.coalesce("parquet_exists", F.lit(False)).alias("parquet_exists"),
        "csv_bytes",
        "parquet_bytes",
        readable_bytes(csv_b).alias("csv_size"),
        readable_bytes(pq_b).alias("parquet_size"),
        F.when(csv_b == 0, F.lit(float("inf"))).otherwise(pq_b.cast("double") / csv_b).alias("ratio"),
    )


def storage_footprint(listing: DataFrame, csv_root: str = CSV_ROOT, parquet_root: str = PARQUET_ROOT) -> DataFrame:
    """Bytes of the CSV and Parquet event datasets; fails when a root is absent.

    The existence check is one small action over the same aggregate; the CSV
    root is checked first.
    """
    full = storage_footprint_of(listing, csv_root, parquet_root)
    flags = full.select("csv_exists", "parquet_exists").first()
    if flags is None or not flags["csv_exists"]:
        raise FileNotFoundError(csv_root)
    if not flags["parquet_exists"]:
        raise FileNotFoundError(parquet_root)
    return full.drop("csv_exists", "parquet_exists")


def storage_footprint_by_partition(listing: DataFrame, roots: list[str] = DATASET_ROOTS) -> DataFrame:
    """(dataset, partition_date, files, bytes) per dataset root and date= partition."""
    path = F.col("path")
    dataset = None
    for root in roots:
        cond = counted_under(path, root)
        dataset = F.when(cond, F.lit(root)) if dataset is None else dataset.when(cond, F.lit(root))
    part = F.regexp_extract(path, r"/date=(\d{4}-\d{2}-\d{2})/", 1)
    return (
        listing.select(
            dataset.alias("dataset"),
            F.try_to_date(F.nullif(part, F.lit("")), "yyyy-MM-dd").alias("partition_date"),
            F.col("length"),
        )
        .where(F.col("dataset").isNotNull())
        .groupBy("dataset", "partition_date")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    )
