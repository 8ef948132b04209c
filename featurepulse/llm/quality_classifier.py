"""Quality scores from a hashed word n-gram logistic regression.

The model is trained online with follow-the-regularised-leader (FTRL-proximal)
updates, one labelled document at a time, and scores a document as a sparse dot
product of its n-gram counts with the weights.

An n-gram is one word or two neighbouring words.  Each is hashed twice: as
written in lower case, and as its shape (kinds of the first and last character
and a length class), so that unseen words still count.  A word repeating its
predecessor has a shape of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurepulse.llm.textbytes import LOWER, joined, mixed, slices, word_table, words

BITS = 18
_WORDS = word_table()
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123], _KIND[128:] = 97, 97
_KIND[65:91] = 65
_KIND[48:58] = 48
_PAIR, _SHAPE, _AGAIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(7)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram of the texts, and the word count of each text."""
    data, starts = joined(texts)
    w = words(LOWER[data], starts, _WORDS)
    if not len(w.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.diff(w.firsts)
    same_text = w.owner[1:] == w.owner[:-1]
    again = np.zeros(len(w.hashes), np.uint64)
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & same_text
    size = np.minimum(w.ends - w.starts, 15).astype(np.uint64) >> np.uint64(2)
    shape = mixed((_KIND[data[w.starts]] << np.uint64(16)) + (_KIND[data[w.ends - 1]] << np.uint64(8)) + (size << np.uint64(3)) + again * _AGAIN + _SHAPE)
    grams, owners = [w.hashes, shape], [w.owner, w.owner]
    for one in (w.hashes, shape):
        grams.append(mixed(one[:-1] * _PAIR + one[1:])[same_text])
        owners.append(w.owner[1:][same_text])
    buckets = (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate(owners), buckets, np.diff(w.firsts)


def _ngram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            owner, bucket, n_words = ngram_buckets(part["text"])
            keys, counts = np.unique(owner << BITS | bucket, return_counts=True)
            ends = np.searchsorted(keys >> BITS, np.arange(part.num_rows + 1)).astype(np.int32)
            value = counts / np.sqrt(np.maximum(n_words, 1))[keys >> BITS]
            yield pa.record_batch(
                [
                    part["position"],
                    part["quality"],
                    pa.ListArray.from_arrays(ends, (keys & ((1 << BITS) - 1)).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, value.astype(np.float32)),
                ],
                ["position", "quality", "buckets", "counts"],
            )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.05,
) -> np.ndarray:
    """Weights per bucket, the last one the intercept, from labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null rows are ignored).  At most ``max_rows``
    labelled rows take part, those with the smallest hash of the id; n-grams
    are counted in parallel and one task applies the updates in hash order.
    Without any labelled row all weights are 0.
    """
    rows = (
        labels.select("doc_id", "quality")
        .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .withColumn("position", F.xxhash64(F.lit("order"), "doc_id"))
        .orderBy("position", "doc_id", "quality")
        .limit(max_rows)
    )
    # At most max_rows rows of three numbers.
    chosen = documents.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("position", F.col("quality").cast("int").alias("quality"), "text")
    counted = chosen.mapInArrow(_ngram_rows, "position long, quality int, buckets array<int>, counts array<float>")

    def updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

        def weights(zi, ni):
            return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

        for batch in batches:
            for y, idx, x in zip(batch["quality"].to_pylist(), batch["buckets"], batch["counts"], strict=True):
                i = np.append(idx.values.to_numpy(), 1 << BITS)
                v = np.append(x.values.to_numpy(), 1.0)
                zi, ni = z[i], n[i]
                w = weights(zi, ni)
                g = (1 / (1 + np.exp(-np.clip(w @ v, -30, 30))) - y) * v
                z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
                n[i] = ni + g * g
        yield pa.record_batch([pa.array([weights(z, n).astype(np.float32).tobytes()], pa.binary())], ["weights"])

    model = counted.repartition(1).sortWithinPartitions("position", "quality").mapInArrow(updates, "weights binary").collect()
    return np.frombuffer(model[0][0], np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)


def score(documents: DataFrame, weights: np.ndarray, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that a text is good.

    Each row of ``documents`` gives one row, repeated ids included.  A null,
    empty or blank text gets the score of the intercept alone.  Columns of
    ``documents`` named in ``carry`` follow ``doc_id`` unchanged.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for part in slices(batch):
                owner, bucket, n_words = ngram_buckets(part["text"])
                total = np.bincount(owner, w[bucket], part.num_rows) / np.sqrt(np.maximum(n_words, 1)) + w[-1]
                found = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
                yield pa.record_batch([*(part[c] for c in kept), found], [*kept, "score"])

    kept = ["doc_id", *carry]
    schema = StructType(documents.select(*kept).schema.fields).add("score", "double")
    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(scores, schema)


def classified(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """Score and predicted class of every document, with the fold kept out of training marked.

    Labels of documents whose ``crc32`` of the id as text is divisible by
    ``folds`` are held out, so accuracy can be measured on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    scored = score(documents, train(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
