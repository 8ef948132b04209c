"""Landed CSV event files read as they are.

Producers send headered CSV files whose columns vary: reordered, an extra
``app_version``, a missing ``latency_ms`` or even a missing required column.
Spark's CSV reader binds columns by position for a whole read, so files are
grouped by header layout and each layout is read with its own schema, bound by
name (``enforceSchema`` off turns any mismatch into an error instead of a
silent swap).  Text stays text: ids such as 'NA' or '007' are kept, doubled
quotes are unescaped, blank lines are skipped.

Lines whose field count differs from the header are found from a plain text
scan, where the header of each file is its first line: field separators
outside quoted fields are counted per line.  Fields with quoted line breaks
need ``multi_line`` reads and are not counted by the text scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDED_COLUMNS = ["timestamp", "user_id", "event", "feature_id", "latency_ms", "app_version"]
CORRUPT_COLUMN = "_corrupt_record"
_QUOTED_FIELD = r'"(?:[^"]|"")*"'


def landed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(source_file, is_header, value) for every line of the files, blank ones dropped."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        "value",
    )
    first = (
        lines.where(F.col("_block") == 0)
        .groupBy("source_file")
        .agg(F.min("_mid").alias("_header_mid"))
    )
    return (
        lines.join(first, "source_file", "left")
        .select(
            "source_file",
            (F.col("_mid") == F.col("_header_mid")).alias("is_header"),
            "value",
        )
        .where(F.length("value") > 0)
    )


def field_count(line) -> F.Column:
    """Fields in one CSV line: separators outside quoted fields, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "q")
    return F.size(F.split(unquoted, ",", -1))


def landed_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(source_file, header) from the first line of each file."""
    return landed_lines(spark, paths).where("is_header").select("source_file", F.col("value").alias("header"))


def malformed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(source_file, lines, malformed_lines): data lines and those with a wrong field count."""
    place = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    # One pass: lines are counted per number of fields, and compared with the header once that is known.
    per_width = (
        spark.read.text(paths)
        .select(F.col("_metadata.file_path").alias("source_file"), field_count(F.col("value")).alias("fields"), (F.length("value") > 0).alias("filled"), place.alias("place"))
        .groupBy("source_file", "fields", "filled")
        .agg(F.count("*").alias("lines"), F.min("place").alias("place"))
    )
    first = F.min(F.when(F.col("place").isNotNull(), F.struct("place", "fields", "filled"))).over(Window.partitionBy("source_file"))
    wrong = F.when(F.col("fields") != F.col("header.fields"), F.col("lines")).otherwise(0)
    return (
        per_width.withColumn("header", first)
        .where("filled AND header.filled")
        .groupBy("source_file")
        .agg((F.sum("lines") - 1).alias("lines"), F.sum(wrong).alias("malformed_lines"))
    )


def read_landed_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Landed rows as text fields bound by header name, one read per header layout.

    Columns: source_file, header, the landed columns (null when a file lacks
    them), any other columns of the headers, and ``_corrupt_record`` holding
    the raw line of rows with too many or too few fields.  The distinct
    header layouts (a handful) and their file lists are collected to plan one
    read per layout.
    """
    headers = landed_headers(spark, paths)
    layouts = [r.header for r in headers.select("header").distinct().collect()]
    reads = []
    for header in layouts:
        names = header.split(",")
        files = [r.source_file for r in headers.where(F.col("header") == header).select("source_file").collect()]
        schema = ", ".join(f"`{n}` string" for n in names) + f", {CORRUPT_COLUMN} string"
        df = (
            spark.read.option("header", "true")
            .option("enforceSchema", "false")
            .option("escape", '"')
            .option("multiLine", str(multi_line).lower())
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .schema(schema)
            .csv(files)
            .withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("header", F.lit(header))
        )
        for c in LANDED_COLUMNS:
            if c not in names:
                df = df.withColumn(c, F.lit(None).cast("string"))
        reads.append(df)
    if not reads:
        return spark.createDataFrame(
            [], ", ".join(["source_file string", "header string"] + [f"{c} string" for c in LANDED_COLUMNS] + [f"{CORRUPT_COLUMN} string"])
        )
    front = ["source_file", "header", *LANDED_COLUMNS]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reads)
    rest = [c for c in union.columns if c not in front]
    return union.select(*front, *rest)
