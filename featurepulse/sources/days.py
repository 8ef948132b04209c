"""Tables stored as one folder per UTC day, changed day by day.

A job that changes some days of a table writes their new content to a hidden
folder beside the table first.  ``swap_days`` then notes all moves in a small
plan file and carries them out: each old day folder goes to a hidden
``.<table>.replaced-<token>`` folder, the new one takes its place.  A job that
dies before the plan is written has changed nothing.  If it dies later, the next
job's ``finish_swaps`` carries out what is left, so no row is lost or doubled;
a move that was already made is left alone.  One plan may cover several tables,
which then change together.  Files of all other days keep their names.

Only one job may change a table at a time, and a reader may see a day missing
between its two renames.  Replaced days are kept until the lake's retention
policy removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.sources.sinks import _fs_and_path, micros_timestamps


@dataclass
class DayChange:
    """New content of some day folders of a table; a listed folder that ``staged`` lacks is dropped."""

    table: str
    staged: str
    folders: list[str]


def day_folder(day) -> str:
    return f"date={day.isoformat()}"


def hidden_sibling(spark: SparkSession, path: str, purpose: str) -> str:
    """A new hidden path beside ``path``, on the same file system."""
    _, p, _ = _fs_and_path(spark, path)
    return f"{p.getParent().toString()}/.{p.getName()}.{purpose}-{uuid.uuid4().hex}"


def write_days(df: DataFrame, path: str, order: str) -> str:
    """Write ``df``, which has a ``date`` column, to the new folder ``path`` in (date, ``order``) order.

    Ranges of (date, ``order``) are dealt to the tasks, so a day with very many
    rows is written by several of them and a quiet one leaves a single file.
    """
    return write_days_in_place(df.repartitionByRange("date", order), path, order)


def write_days_in_place(df: DataFrame, path: str, order: str) -> str:
    """As :func:`write_days`, by the tasks that hold the rows: for rows that come from few files a day."""
    with micros_timestamps(df.sparkSession):
        (
            df.sortWithinPartitions("date", order)
            .write.partitionBy("date")
            .option("compression", "zstd")
            .parquet(path)
        )
    return path


def has_days(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return fs.exists(p) and any(s.getPath().getName().startswith("date=") for s in fs.listStatus(p))


def read_days(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``.

    Columns come from ``schema`` (DDL), else from the files of all days, with
    ``date`` last; then a table without any day gives None.
    """
    stored = has_days(spark, path)
    if schema:
        empty = spark.createDataFrame([], schema)
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if stored else empty
    return spark.read.option("mergeSchema", "true").parquet(path) if stored else None


def distinct_days(df: DataFrame) -> list:
    """The non-null values of ``date``; there are only as many as calendar days."""
    return sorted(r.date for r in df.select("date").where(F.col("date").isNotNull()).distinct().collect())


def swap_days(spark: SparkSession, changes: list[DayChange]) -> None:
    """Put all changed days in place, as described above."""
    moves = []
    for change in changes:
        fs, staged, jvm = _fs_and_path(spark, change.staged)
        new = {s.getPath().getName() for s in fs.listStatus(staged)} if fs.exists(staged) else set()
        aside = hidden_sibling(spark, change.table, "replaced")
        moves += [
            [f"{change.staged}/{f}" if f in new else None, f"{change.table}/{f}", f"{aside}/{f}"] for f in change.folders
        ]
    plan = hidden_sibling(spark, changes[0].table, "swap")
    fs, draft, jvm = _fs_and_path(spark, plan + ".draft")
    out = fs.create(draft)
    out.write(json.dumps(moves).encode())
    out.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(plan)):
        raise OSError(f"could not write the plan {plan}")
    _carry_out(spark, plan)


def finish_swaps(spark: SparkSession, *tables: str) -> None:
    """Carry out what jobs that died left to do on these tables."""
    for table in tables:
        fs, p, jvm = _fs_and_path(spark, table)
        if fs.exists(p.getParent()):
            for status in fs.listStatus(p.getParent()):
                name = status.getPath().getName()
                if name.startswith(f".{p.getName()}.swap-") and "." not in name[len(p.getName()) + 2 :]:
                    _carry_out(spark, status.getPath().toString())


def _carry_out(spark: SparkSession, plan: str) -> None:
    fs, plan_path, jvm = _fs_and_path(spark, plan)
    stream = fs.open(plan_path)
    moves = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    for source, target, aside in moves:
        _move(spark, source, target, aside)
    fs.rename(plan_path, jvm.org.apache.hadoop.fs.Path(plan + ".done"))


def _move(spark: SparkSession, source: str | None, target: str, aside: str) -> None:
    fs, target_path, jvm = _fs_and_path(spark, target)
    aside_path = jvm.org.apache.hadoop.fs.Path(aside)
    source_path = source and jvm.org.apache.hadoop.fs.Path(source)
    if source_path and not fs.exists(source_path):
        return
    if fs.exists(target_path) and not fs.exists(aside_path):
        fs.mkdirs(aside_path.getParent())
        if not fs.rename(target_path, aside_path):
            raise OSError(f"could not move {target} aside")
    if source_path:
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move new content into {target}")
