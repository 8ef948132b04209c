"""Maintenance of the archived daily rollup table.

The archive is append-only by history: reruns appended exact copies and, now
and then, conflicting versions of the same (date, feature_id).  These
operators find such keys, reconcile stored counts with recomputed ones, and
merge fresh metrics back in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_COLUMNS = ["date", "feature_id", "events", "p50", "p95", "dau", "mau_30d"]


def rollup_conflicts(rollups: DataFrame) -> DataFrame:
    """(date, feature_id, copies, versions) for keys stored more than once.

    versions counts distinct rows over all columns; grouping treats null as
    equal to null and NaN as equal to NaN.
    """
    per_version = rollups.groupBy(*rollups.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("date", "feature_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def reconcile_counts(archived: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare archived and computed daily event counts per (date, feature_id).

    ``archived`` is the rollup table (the largest events among a key's rows
    counts) and ``computed`` a (date, feature_id, events) table.  status is
    'match', 'differs', 'only_archived' or 'only_computed'.
    """
    a = archived.groupBy("date", "feature_id").agg(F.max("events").alias("archived_events"))
    c = computed.select("date", "feature_id", F.col("events").alias("computed_events"))
    joined = a.join(c, ["date", "feature_id"], "full_outer")
    status = (
        F.when(F.col("computed_events").isNull(), F.lit("only_archived"))
        .when(F.col("archived_events").isNull(), F.lit("only_computed"))
        .when(F.col("archived_events") == F.col("computed_events"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "date",
        "feature_id",
        F.col("archived_events").cast("bigint").alias("archived_events"),
        F.col("computed_events").cast("bigint").alias("computed_events"),
        status.alias("status"),
    )


def merge_metrics(rollups: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rollup rows after replacing every key that ``fresh`` recomputes.

    All stored rows of a recomputed (date, feature_id) give way to the one
    fresh row; rows of other keys stay exactly as they are, copies included.
    """
    cols = rollups.columns
    kept = rollups.join(fresh.select("date", "feature_id"), ["date", "feature_id"], "left_anti")
    return kept.select(*cols).unionByName(fresh.select(*cols))
