"""Jobs that keep stored events and stored daily metrics in step.

Both tables are stored by UTC day (:mod:`featurepulse.sources.days`).  Distinct
users and percentiles cannot be corrected by adding or subtracting, so the days
whose events changed are computed anew.  Rolling users also change on the
following days of their window; those days are rewritten too, and no others.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurepulse.functions.numbers import parse_latency_text
from featurepulse.functions.time import utc_date
from featurepulse.operators import metrics
from featurepulse.session import scratch_path
from featurepulse.sources import days, tables
from featurepulse.sources.listing import list_files
from featurepulse.sources.sinks import micros_timestamps, setting


def store_tables(events: DataFrame, events_path: str, metrics_path: str, window_days: int = 30) -> None:
    """Write events and their daily metrics as new tables by day."""
    metrics.require_parsed_timestamps(events)
    days.write_days(events.withColumn("date", utc_date("timestamp")), events_path, "timestamp")
    days.write_days(metrics.daily_metrics(events, window_days), metrics_path, "feature_id")


def erase_users(
    spark: SparkSession, events_path: str, metrics_path: str, users: DataFrame, window_days: int = 30
) -> list[date]:
    """Remove all rows of ``users`` (a ``user_id`` column, exact text) and restate the metrics; the days rewritten.

    Rows without a user stay.  Events and metrics change together: a run that
    fails leaves both as they were, or lets the next run finish.  A second run
    finds nobody to erase and writes nothing.  The replaced day folders beside
    the tables still hold the erased rows; an erasure is complete once the
    lake's retention policy has removed them.
    """
    days.finish_swaps(spark, events_path, metrics_path)
    events = days.read_days(spark, events_path)
    if events is None:
        return []
    gone = users.select("user_id").distinct()
    hit = days.distinct_days(events.join(gone, "user_id", "left_semi"))
    if not hit:
        return []
    on_hit_days = F.col("date").isin(hit)
    staged_events = days.hidden_sibling(spark, events_path, "staging")
    kept = events.where(on_hit_days).join(gone, "user_id", "left_anti").select(*events.columns)
    days.write_days_in_place(kept, staged_events, "timestamp")
    remaining = events.where(~on_hit_days).unionByName(spark.read.schema(events.schema).parquet(staged_events))

    stored = days.read_days(spark, metrics_path, metrics.metric_schema(window_days))
    restated = metrics.restated_metrics(remaining, stored, hit, window_days)
    staged_metrics = days.write_days(restated, days.hidden_sibling(spark, metrics_path, "staging"), "feature_id")
    affected = metrics.restated_days(hit, window_days)
    days.swap_days(
        spark,
        [
            days.DayChange(events_path, staged_events, [days.day_folder(d) for d in hit]),
            days.DayChange(metrics_path, staged_metrics, [days.day_folder(d) for d in affected]),
        ],
    )
    return affected


def refresh_metrics(
    spark: SparkSession, events: DataFrame, metrics_path: str, since: datetime, window_days: int = 30
) -> DataFrame:
    """Take events received at or after ``since`` into the stored metrics; all metrics with their ``change``.

    ``events`` are all events so far.  New ones may belong to any day.  change is
    ``new`` for a (date, feature_id) that had no row, ``changed`` where a value
    differs from before and ``same`` otherwise.  Only days with a new or changed
    row are rewritten; a failed run leaves the metrics as they were, and can be
    run again.
    """
    days.finish_swaps(spark, metrics_path)
    schema = metrics.metric_schema(window_days)
    stored = days.read_days(spark, metrics_path, schema)
    if "date" not in events.columns:
        events = events.withColumn("date", utc_date("timestamp"))
    arrived = days.distinct_days(events.where(F.col("received_at") >= F.lit(since)))
    restated = metrics.restated_metrics(events, stored, arrived, window_days)

    values = [c for c in stored.columns if c not in ("date", "feature_id")]
    before = stored.select("date", "feature_id", F.struct(*values).alias("before"))
    change = (
        F.when(F.col("before").isNull(), "new")
        .when(F.struct(*values).eqNullSafe(F.col("before")), "same")
        .otherwise("changed")
    )
    report = scratch_path(spark, "metric-changes")
    restated.join(before, ["date", "feature_id"], "left").withColumn("change", change).drop("before").write.parquet(report)
    compared = spark.read.parquet(report)

    rewritten = days.distinct_days(compared.where(F.col("change") != "same"))
    if rewritten:
        staged = days.hidden_sibling(spark, metrics_path, "staging")
        days.write_days(compared.where(F.col("date").isin(rewritten)).drop("change"), staged, "feature_id")
        days.swap_days(spark, [days.DayChange(metrics_path, staged, [days.day_folder(d) for d in rewritten])])
    marks = compared.select("date", "feature_id", "change")
    return (
        days.read_days(spark, metrics_path, schema)
        .join(marks, ["date", "feature_id"], "left")
        .withColumn("change", F.coalesce("change", F.lit("same")))
    )


def backfill_metrics(spark: SparkSession, events: DataFrame, metrics_path: str, first: date, last: date, window_days: int = 30) -> None:
    """Compute the stored metrics of the days from ``first`` to ``last`` anew; the files of all other days stay.

    Rolling users on the first days still count activity before the range.  A day without events loses its rows.
    """
    days.finish_swaps(spark, metrics_path)
    fresh = metrics.metrics_for_dates(events, first.isoformat(), last.isoformat(), window_days)
    staged = days.write_days(fresh, days.hidden_sibling(spark, metrics_path, "staging"), "feature_id")
    span = [first + timedelta(i) for i in range((last - first).days + 1)]
    days.swap_days(spark, [days.DayChange(metrics_path, staged, [days.day_folder(d) for d in span])])


def day_sizes(spark: SparkSession, path: str) -> DataFrame:
    """(date, files, bytes, smallest) per stored day; ``smallest`` holds the two smallest file sizes."""
    day = F.to_date(F.regexp_extract("path", r"/date=(\d{4}-\d{2}-\d{2})/[^/]*$", 1))
    listed = list_files(spark, path).where(F.col("path").endswith(".parquet")).select(day.alias("date"), "length")
    lengths = F.array_sort(F.collect_list("length"))
    return listed.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), F.slice(lengths, 1, 2).alias("smallest")
    )


def scattered_days(spark: SparkSession, path: str, target_bytes: int) -> list[tuple[date, int]]:
    """Days whose rows fit in fewer files of ``target_bytes``, with that number of files.

    A day is left alone where merging can't lower its number of files, or where no two of its files fit together.
    """
    wanted = F.ceil(F.col("bytes") / target_bytes)
    together = F.aggregate("smallest", F.lit(0).cast("long"), lambda total, size: total + size)
    found = day_sizes(spark, path).where((F.col("files") > wanted) & (together <= target_bytes))
    return [(r.date, r.wanted) for r in found.select("date", wanted.alias("wanted")).orderBy("date").collect()]


# Days merged by one job; each adds a scan to its plan.
DAYS_PER_JOB = 100


def _one_task_per_day(stored: DataFrame, whole: list[date]) -> DataFrame:
    """Rows of the days ``whole``, each day in a partition of its own."""
    return reduce(DataFrame.unionAll, [stored.where(F.col("date") == F.lit(d)).coalesce(1) for d in whole])


def _dealt_to_files(stored: DataFrame, wanted: list[tuple[date, int]]) -> DataFrame:
    """Rows of the given days, each day dealt evenly to its number of partitions."""
    starts = accumulate((n for _, n in wanted), initial=0)
    layout = stored.sparkSession.createDataFrame(
        [(d, n, first) for (d, n), first in zip(wanted, starts)], "date date, _files long, _first long"
    )
    rows = stored.where(F.col("date").isin([d for d, _ in wanted])).select(
        "*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    )
    file = (F.col("_first") + F.pmod("_place", "_files")).cast("int")
    return rows.join(layout, "date").repartitionById(sum(n for _, n in wanted), file).select(*stored.columns)


def compact_days(spark: SparkSession, path: str, order: str, target_bytes: int = 128 << 20) -> list[date]:
    """Merge the small files of each day of the table at ``path``; the days rewritten.

    Every row stays, repeats included, in ``order`` within its file.  A day ends as one file, or as files near
    ``target_bytes`` if it is larger.  A day that fits in one file is read and written by one task, without a
    shuffle.  Rows of larger days are dealt by their place in the old files, so each task writes one
    file of about equal size whatever the rows hold.  Merged files may compress better than expected and fit in
    fewer files still; such days are merged once more before anything is swapped, so a second run finds nothing
    to do.  A run that fails changes nothing or is finished by the next.
    """
    days.finish_swaps(spark, path)
    changes, source = {}, path
    while days.has_days(spark, source) and (todo := scattered_days(spark, source, target_bytes)):
        stored = days.read_days(spark, source)
        staged = days.hidden_sibling(spark, path, "staging")
        small, large = [d for d, n in todo if n == 1], [(d, n) for d, n in todo if n > 1]
        merged = [_one_task_per_day(stored, small[i : i + DAYS_PER_JOB]) for i in range(0, len(small), DAYS_PER_JOB)]
        if large:
            merged.append(_dealt_to_files(stored, large))
        # Else a union of single partitions is one partition again, and one task would write all days.
        with micros_timestamps(spark), setting(spark, "spark.sql.unionOutputPartitioning", "false"):
            for rows in merged:
                (
                    rows.sortWithinPartitions("date", order)
                    .write.mode("append")
                    .partitionBy("date")
                    .option("compression", "zstd")
                    .parquet(staged)
                )
        changes |= {d: staged for d, _ in todo}
        source = staged
    if changes:
        by_folder = {s: [days.day_folder(d) for d in changes if changes[d] == s] for s in changes.values()}
        days.swap_days(spark, [days.DayChange(path, staged, folders) for staged, folders in by_folder.items()])
    return sorted(changes)


def import_events(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Event tables of other tools as one: instants to the microsecond, finite latencies.

    Each table's own schema decides how its ``timestamp`` and ``latency_ms`` are read, see ``tables.with_instants``.
    The import fails if a timestamp is missing or cannot be read.  Columns that a table lacks are null.
    """
    imported = None
    for path in paths:
        table = tables.with_instants(tables.read_events(spark, path))
        if "latency_ms" in table.columns:
            text = isinstance(table.schema["latency_ms"].dataType, StringType)
            number = parse_latency_text("latency_ms") if text else F.col("latency_ms").cast("double")
            table = table.withColumn("latency_ms", F.when(F.abs(number) < float("inf"), number))
        imported = table if imported is None else imported.unionByName(table, allowMissingColumns=True)
    metrics.require_parsed_timestamps(imported)
    return imported
