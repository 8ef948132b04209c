"""Exact top-k inner products by columnar branch and bound.

Vectors become integers.  Each task holds its candidates in vertical layout,
one row per dimension, and adds up products a block of dimensions at a time.
After each block, the norms of the dimensions still to come bound what a
candidate can gain (Cauchy-Schwarz); candidates that can no longer reach the
k-th best score of any query at hand are compacted away.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSION_BLOCK = 16
QUERY_BLOCK = 64
_LONG = np.iinfo(np.int64)  # scores are longs


def integer_rows(ids: pa.Array, vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and ``floor(scale * x)`` of the usable vectors, shorter ones padded with 0.

    A vector that is null or holds a null or non-finite component is left out,
    as is one without an id.
    """
    given = pc.and_(vectors.is_valid(), ids.is_valid())
    ids, vectors = ids.filter(given), vectors.filter(given)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    good = np.bincount(row, ~np.isfinite(flat), len(lengths)) == 0
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))))
    with np.errstate(over="ignore"):
        matrix[row, column] = np.floor(scale * flat)
    good &= np.isfinite(matrix).all(axis=1)
    return ids.to_numpy(zero_copy_only=False)[good].astype(np.int64), matrix[good]


def _exact(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in a number type in which every inner product is exact, equally wide."""
    width = max(queries.shape[1], candidates.shape[1])
    padded = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, candidates)]
    if float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(width, 1) < 2**53:
        return padded[0], padded[1]
    return tuple(np.array([[int(x) for x in r] for r in m], object).reshape(m.shape) for m in padded)


class Best:
    """The ``k`` best candidates so far of one query; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        if len(scores) > self.k and scores.dtype != object:
            enough = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[enough], ids[enough]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, best: list[Best]) -> None:
    """Update the best candidates of a block of queries with a block of candidates."""
    q, c = _exact(queries, candidates)
    columns, total = c.T, np.zeros((len(q), len(ids)), c.dtype)
    tails_q = np.sqrt(np.cumsum((queries**2)[:, ::-1], axis=1))[:, ::-1]
    tails_c = np.sqrt(np.cumsum((candidates**2)[:, ::-1], axis=1))[:, ::-1]
    least = np.array([float(b.least) for b in best])
    for at in range(0, q.shape[1], DIMENSION_BLOCK):
        stop = at + DIMENSION_BLOCK
        total = total + q[:, at:stop] @ columns[at:stop]
        if stop < min(queries.shape[1], candidates.shape[1]):
            gain = np.outer(tails_q[:, stop], tails_c[:, stop])
            reach = total.astype(float) + gain * (1 + 1e-9) + 1
            keep = (reach >= least[:, None] - np.abs(np.nan_to_num(least, neginf=0))[:, None] * 1e-12).any(axis=0)
            if not keep.all():
                ids, columns, total, tails_c = ids[keep], columns[:, keep], total[:, keep], tails_c[keep]
    if total.dtype == object:
        total = np.minimum(np.maximum(total, _LONG.min), _LONG.max)
    for k, own in enumerate(best):
        fit = (total[k] >= own.least) & (ids != query_ids[k])
        if fit.any():
            own.offer(total[k][fit], ids[fit])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, queries_at_once: int = 16_384) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query row.

    ``vectors`` has a 64-bit ``vec_id`` and an array ``embedding``; components x
    count as ``floor(scale * x)``.  Every usable row but those with the query's
    own id is a candidate.  If a query id is repeated, its smallest usable vector asks.
    Scores beyond the range of a long count as its nearest end.

    Queries are taken in sets of about ``queries_at_once`` by hash of their id,
    so only a bounded number is broadcast at a time; each set scans all
    candidates once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < float("inf"))
    queries = rows.where(is_query & usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sets = max(1, -(-queries.count() // queries_at_once))
    found = []
    for part in range(sets):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == part).toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
        shared = spark.sparkContext.broadcast(integer_rows(columns[0], columns[1], scale))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries = shared.value
            best = [Best(k) for _ in query_ids]
            for batch in batches:
                ids, candidates = integer_rows(batch["vec_id"], batch["embedding"], scale)
                for at in range(0, len(query_ids) if len(ids) else 0, QUERY_BLOCK):
                    block = slice(at, at + QUERY_BLOCK)
                    search_block(query_ids[block], queries[block], ids, candidates, best[block])
            for query_id, own in zip(query_ids.tolist(), best, strict=True):
                if len(own.ids):
                    scores = pa.array([int(s) for s in own.scores])
                    yield pa.record_batch([pa.array([query_id] * len(scores)), pa.array(own.ids), scores], ["query_id", "vec_id", "score"])

        found.append(rows.mapInArrow(search, "query_id long, vec_id long, score long"))
    # Every task has cut its rows to k per query, so a query has k rows per task here.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
