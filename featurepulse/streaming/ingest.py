"""Continuous and incremental ingest of landed event files.

The stream carries landed files: every row of a landed CSV file together with
the file's name and header line (source_file, header, line_no and the text
fields).  A file always lands whole in one micro-batch, so each batch
validates its files exactly as the batch ingest job does, appends the typed
rows of passing files to the event table and sends failing files with their
reason to a quarantine table.  Both outputs are changelogs keyed by batch,
and the checkpoint remembers which files were processed, so a restarted run
neither loses nor repeats a file.  Run it continuously, or as repeated
``availableNow`` runs for scheduled incremental ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurepulse.operators import validation
from featurepulse.streaming import changelog
from featurepulse.streaming.aggregates import DEFAULT_TRIGGER

EVENT_SCHEMA = "timestamp timestamp, user_id string, event string, feature_id string, latency_ms double, app_version string"
QUARANTINE_SCHEMA = "source_file string, reason string"


def landed_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream of rows, one Parquet file per landing."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _ingest_batch(batch: DataFrame, batch_id: int, events_path: str, quarantine_path: str) -> None:
    batch = batch.persist()
    try:
        files = batch.select("source_file", "header").dropDuplicates(["source_file"])
        rows = batch.drop("header")
        verdicts = validation.file_verdicts(rows, files).persist()
        accepted = validation.accepted_events(rows, verdicts)
        changelog.write_batch(accepted, events_path, batch_id)
        changelog.write_batch(verdicts.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
        verdicts.unpersist()
    finally:
        batch.unpersist()


def start_ingest(
    stream: DataFrame, events_path: str, quarantine_path: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(batch, batch_id, events_path, quarantine_path)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_ingested(spark: SparkSession, events_path: str) -> DataFrame:
    return changelog.read_all(spark, events_path, EVENT_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return changelog.read_all(spark, quarantine_path, QUARANTINE_SCHEMA)
