"""Global ordering with consecutive positions, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the frame is range-partitioned and sorted once, and each row records
its partition and its index within it.  That sorted frame is checkpointed to
the shared checkpoint folder, so the per-partition counts and the positions
are both derived from the very same partitions (and an executor loss cannot
make them disagree).  Position = index within the partition + rows in all
earlier partitions; the offsets table has one row per partition, a broadcast
whose size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.session import checkpoint_dir

_PARTITION_SHIFT = 2**33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position column following ``order``; other columns unchanged."""
    cols = df.columns
    checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .select(*cols, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_rows").over(before) - F.col("_rows")).alias("_offset"))
    local_index = F.col("_mid") - F.col("_part").cast("bigint") * F.lit(_PARTITION_SHIFT)
    return sorted_df.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local_index + F.lit(1)).cast("bigint").alias(name), *cols
    )
