"""Preparing a document table for training: filter, deduplicate, pack.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns the packed pieces.  Stages are
written as Parquet and reread, so each can be restarted on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.llm import language_id, ngram_join, packing, quality_classifier, repeated_passages
from featurepulse.llm.queries import tokenizer_file
from featurepulse.llm.staging import staged
from featurepulse.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go.  A missing ``lang`` is filled in.

    If no document tells its language, none can be learned: all texts with letters stay, without a ``lang``.
    """
    languages, vectors = language_id.prototypes(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language_id.identified(docs, languages, vectors, carry=COLUMNS[1:])
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or higher."""
    weights = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.score(docs, weights, carry=COLUMNS[1:]).where("score >= 0.3").select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest id; rows without an id come last."""
    # Ids may be missing or repeated, so rows are told apart by numbers, written down to stay the same.
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), *COLUMNS), "numbered-documents")
    linked = ngram_join.linked_documents(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = linked.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first)
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere; characters cut in half go, and texts with nothing left."""
    cut = repeated_passages.without_repeats(docs, carry=["lang", "source"])
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))).otherwise(F.col("kept").cast("string"))
    cut = cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token sequences of at most 2048 ids."""
    return packing.packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a warehouse folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
