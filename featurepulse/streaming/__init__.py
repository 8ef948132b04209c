"""Structured Streaming versions of the daily jobs.

Event streams are folders of Parquet files that grow as data lands.  Each
query keeps its progress in a checkpoint folder, so it can be stopped and
started again without losing or double counting rows.  Aggregates are kept in
Spark's state store and their changed rows are written per micro-batch into
changelog tables (see :mod:`featurepulse.streaming.changelog`).
"""
