"""Named corpus queries: each applies one operator to a whole table of a warehouse folder."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepulse.llm import (
    collocations,
    language_id,
    lexical_search,
    license_scan,
    ngram_join,
    packing,
    personal_data,
    piece_tokenizer,
    quality_classifier,
    quality_rules,
    repeated_passages,
    top_k_search,
    warc,
)
from featurepulse.session import scratch_path
from featurepulse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian 32-bit numbers."""
    cuts, data = ids.offsets.to_pylist(), ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.int64())


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word runs."""
    return ngram_join.linked_documents(read_table(spark, base_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from each document because 200 of them in a row occur elsewhere, and a digest of the rest."""
    cut = repeated_passages.without_repeats(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled ones."""
    return language_id.with_predicted_language(read_table(spark, base_dir, "documents"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of each document and whether weakly supervised rules keep it."""
    return quality_rules.judged(read_table(spark, base_dir, "documents"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document from a classifier trained on labelled ones."""
    return quality_classifier.classified(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document as pieces of a SentencePiece model."""
    return piece_tokenizer.encoded(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives, as their capture index lists them."""
    return warc.archived(read_table(spark, base_dir, "pages"), scratch_path(spark, "web-archive"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return license_scan.scanned(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents in token sequences of at most 2048 ids, and a digest of the ids of each piece."""
    pieces = packing.packed(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    digest = F.arrow_udf(ids_crc32, "long")("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most similar vectors for every hundredth one."""
    return top_k_search.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts of the strict formats, a digest of their places, and all spans."""
    found = personal_data.personal_spans(read_table(spark, base_dir, "documents"))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    strict = F.concat(*map(named, personal_data.STRICT))
    others = F.transform("others", lambda s: F.concat_ws(":", s["name"], s["start"], s["end"]))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.STRICT]
    digest = F.sha2(F.array_join(strict, ",").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.array_join(F.concat(strict, others), ",").alias("spans"))


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by its terms."""
    return lexical_search.ranked_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
