"""Exact ranked search by weighted term frequency, over blocked posting lists.

Queries are known beforehand, so documents are first reduced to the terms that some
query holds.  Tasks then search one shard of documents at a time.  In a shard each
term's posting list is ordered by document similarity, as given by random
projections, and cut into blocks.  A block stores the largest contribution of each
term to any of its documents.  These summaries bound a query's score within the
block from above, and a block is skipped only if that bound is below the query's
tenth best score so far.  Lists are opened from the most to the least promising
term, until what is left cannot reach that score either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged
from featurepulse.llm.textbytes import LOWER, joined, slices, word_table, words

BREAKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
QUERIES_PER_PASS = 2_000
SHARD_CELLS = 1 << 25
BLOCK_POSTINGS = 64
PROJECTIONS = 8


def _terms(texts: pa.Array):
    data, starts = joined(texts)
    return words(LOWER[data], starts, word_table(BREAKS, b""))


@dataclass
class Query:
    """A query's distinct terms as indices, in order, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


def term_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, tfs) of every text with a term: its length, and how often it holds the terms of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _terms(part["text"])
                place = np.searchsorted(vocabulary, found.hashes).clip(max=max(len(vocabulary) - 1, 0))
                known = vocabulary[place] == found.hashes if len(vocabulary) else np.zeros(len(place), bool)
                cells, tfs = np.unique(found.owner[known] * max(len(vocabulary), 1) + place[known], return_counts=True)
                owner, term = np.divmod(cells, max(len(vocabulary), 1))
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, x.astype(np.int32)) for x in (term, tfs)]
                yield pa.record_batch([part["doc_id"], pa.array(np.diff(found.firsts)), *lists], ["doc_id", "n", "terms", "tfs"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").isNotNull())
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>").where("n > 0")


class Shard:
    """Documents of a task: contributions of all terms, and posting lists in blocks."""

    def __init__(self, part: pa.RecordBatch, n_terms: int, corpus: Row):
        tf, term = (part[c].flatten().to_numpy().astype(np.int64) for c in ("tfs", "terms"))
        sizes = part["terms"].value_lengths().to_numpy()
        owner, n = np.repeat(np.arange(part.num_rows), sizes), part["n"].to_numpy()
        norm = 10 + 90 * n * corpus.documents // corpus.terms
        value = 1_000_000_000 * tf // (1000 * tf + 8 * norm[owner])

        # Documents with the same signs of random projections are alike and stand together.
        signs = np.random.default_rng(1).choice([-1.0, 1.0], (n_terms, PROJECTIONS))
        sums = np.stack([np.bincount(owner, value * signs[term, j], part.num_rows) for j in range(PROJECTIONS)])
        order = np.lexsort((sums[0], *(sums > np.median(sums, axis=1, keepdims=True))))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))

        self.ids = part["doc_id"].to_numpy()[order]
        self.values = np.zeros((part.num_rows, n_terms), np.int32)
        self.values[place[owner], term] = value
        self.top = self.values.max(axis=0).astype(np.int64)
        by_term = np.lexsort((place[owner], term))
        self.postings, self.cuts = place[owner][by_term], np.searchsorted(term[by_term], np.arange(n_terms + 1))
        self.summaries: dict[int, np.ndarray] = {}

    def blocks(self, term: int, company: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A term's postings, and per block the largest values of the terms in ``company``."""
        postings = self.postings[self.cuts[term] : self.cuts[term + 1]]
        if term not in self.summaries:
            starts = range(0, len(postings), BLOCK_POSTINGS)
            self.summaries[term] = np.array([self.values[np.ix_(postings[s : s + BLOCK_POSTINGS], company)].max(axis=0) for s in starts], np.int64)
        return postings, self.summaries[term]

    def search(self, query: Query, company: list[np.ndarray], best: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best rows (-score, doc_id) among ``best`` and this shard's documents."""
        promise = query.weights * self.top[query.terms]
        order = np.argsort(-promise, kind="stable")
        left = np.cumsum(promise[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)

        def least() -> int:
            return max(1, -best[k - 1, 0]) if len(best) == k else 1

        for at, rest in zip(order, left, strict=True):
            if rest < least():
                break
            term = query.terms[at]
            postings, summary = self.blocks(term, company[term])
            bounds = summary[:, np.searchsorted(company[term], query.terms)] @ query.weights if len(postings) else np.zeros(0)
            ranked, done, step = np.argsort(-bounds, kind="stable"), 0, 1
            while done < len(ranked) and bounds[ranked[done]] >= least():
                chosen = ranked[done : done + step]
                chosen = chosen[bounds[chosen] >= least()]
                done, step = done + step, 2 * step
                rows = np.concatenate([postings[b * BLOCK_POSTINGS : (b + 1) * BLOCK_POSTINGS] for b in chosen])
                rows = rows[~seen[rows]]
                seen[rows] = True
                scores = self.values[np.ix_(rows, query.terms)].astype(np.int64) @ query.weights
                good = scores >= least()
                found = np.concatenate([best, np.column_stack([-scores[good], self.ids[rows[good]]])])
                best = found[np.lexsort((found[:, 1], found[:, 0]))][:k]
        return best


def _search(vectors: DataFrame, queries: list[Query], n_terms: int, corpus: Row, k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of each task for each query."""
    company: list[list[np.ndarray]] = [[] for _ in range(n_terms)]
    for query in queries:
        for term in query.terms:
            company[term].append(query.terms)
    shared = vectors.sparkSession.sparkContext.broadcast((queries, [np.unique(np.concatenate(c)) for c in company]))
    rows_at_once = max(64, SHARD_CELLS // max(n_terms, 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo, together = shared.value
        best = [np.zeros((0, 2), np.int64)] * len(todo)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                shard = Shard(batch.slice(at, rows_at_once), n_terms, corpus)
                best = [shard.search(q, together, b, k) for q, b in zip(todo, best, strict=True)]
        found = np.concatenate([np.zeros((0, 2), np.int64), *best])
        owner = np.repeat(np.arange(len(best)), [len(b) for b in best])
        yield pa.record_batch([pa.array(owner), pa.array(found[:, 1]), pa.array(-found[:, 0])], ["query", "doc_id", "score"])

    usable = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return usable.mapInArrow(search, "query long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each text of ``items``: (item_id, rank, doc_id, score).

    Terms are runs of letters, digits and non-ASCII characters, lower-cased (A-Z).  A
    term weighs floor(1000 ln((2N + 2) / (2 df + 1))), N and df being the documents with
    any term and with this one.  It adds weight * (10^9 tf div (1000 tf + 8 m)), where m
    is 10 plus 90 times the document's length over the mean length, rounded down.  Only
    scores above 0 count, and equal ones go by ``doc_id``.

    Repeated rows of ``items`` count once, repeated documents each on their own.  Items without
    terms, or whose terms occur nowhere, give no rows.  Documents without an id count in
    the statistics only.  Queries are searched in blocks of a fixed number, one pass over
    the documents for each.
    """
    spark, results, block = documents.sparkSession, [], []

    def search_block() -> None:
        found = _terms(pa.array([r.text for r in block], pa.string()))
        vocabulary = np.unique(found.hashes)
        vectors = staged(term_vectors(documents, vocabulary), "term-vectors")
        corpus = vectors.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
        df = {r.term: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
        weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        terms = [np.searchsorted(vocabulary, np.unique(found.hashes[a:b])) for a, b in zip(found.firsts, found.firsts[1:], strict=False)]
        hits = _search(vectors, [Query(t, weights[t]) for t in terms], len(vocabulary), corpus, k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        results.append(hits.withColumn("rank", place).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score"))

    for row in items.where(F.col("text").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        block.append(row)
        if len(block) == QUERIES_PER_PASS:
            search_block()
            block = []
    if block or not results:
        search_block()
    return reduce(DataFrame.unionByName, results)
