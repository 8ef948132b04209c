"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  The overlaps are a sparse matrix product: the incidence
matrix of documents by n-grams times its transpose, taken block by block.

1. Documents with equal sets become one class.
2. Each class keeps a sketch, its n-grams with the smallest hashes.  Linked sets
   share at least ``SHARED`` of the ``SKETCH`` smallest but for a chance below
   3e-15, so classes that share fewer with all others are done.
3. Every n-gram in sketches has a leader, the class with the smallest hash among
   those holding it.  Classes with a leader in common form a group, so each
   candidate pair meets in at least one group.  A class leaves the groups it has
   least in common with, as far as that holds.  Large groups are cut into cells,
   and every pair of cells is a task of bounded size.
4. A task multiplies the incidence matrices of its two cells, a block of n-grams
   at a time.  After each block it drops classes whose overlap so far plus their
   remaining n-grams stays below what their size demands.
5. Links become connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurepulse.llm.components import connected_components
from featurepulse.llm.staging import staged
from featurepulse.llm.textbytes import LOWER, joined, mixed, slices, word_table, words

SKETCH, SHARED = 48, 13
CELL = 500_000
# Stands for the fixed cost of a document in a cell, so that short ones do not pile up.
DOCUMENT_COST = 400
NGRAM_BLOCK = 4096
_WORDS = word_table()


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its word n-grams.

    A text with fewer than ``n`` words has one n-gram, all its words; one
    without words has none.
    """
    data, starts = joined(texts)
    w = words(LOWER[data], starts, _WORDS)
    sizes = np.diff(w.firsts)
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64))
    grams = np.zeros(max(0, len(w.hashes) - n + 1), np.uint64)
    for k in range(n):
        grams += w.hashes[k : k + len(grams)] * factors[k]
    grams = mixed(grams).view(np.int64)
    out = []
    for first, size in zip(w.firsts[:-1].tolist(), sizes.tolist(), strict=True):
        if size >= n:
            own = np.sort(grams[first : first + size - n + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif size:
            short = mixed((w.hashes[first : first + size] * factors[:size]).sum(keepdims=True) + np.uint64(size))
            out.append(short.view(np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out


def overlaps(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach ``percent`` Jaccard similarity, as a boolean matrix."""
    sizes = [np.array([len(s) for s in side], np.int64) for side in (left, right)]
    # |A n B| * (100 + p) >= p * (|A| + |B|) states the threshold in whole numbers.
    needed = percent * (sizes[0][:, None] + sizes[1][None, :])
    linked = np.zeros(needed.shape, bool)
    rows = [np.repeat(np.arange(len(side)), s) for side, s in zip((left, right), sizes, strict=True)]
    grams = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*grams)
    for side in (0, 1):
        at = np.searchsorted(common, grams[side])
        hit = common[np.minimum(at, max(len(common) - 1, 0))] == grams[side] if len(common) else np.zeros(len(at), bool)
        grams[side], rows[side] = at[hit], rows[side][hit]
    alive = [np.arange(len(side)) for side in (left, right)]
    rest = [np.bincount(r, minlength=len(s)) for r, s in zip(rows, (left, right), strict=True)]
    total = np.zeros(needed.shape, np.float32)
    for start in range(0, max(len(common), 1), NGRAM_BLOCK):
        reach = (total + np.minimum(rest[0][alive[0]][:, None], rest[1][alive[1]][None, :])) * (100 + percent) >= needed
        keep = reach.any(axis=1), reach.any(axis=0)
        if not keep[0].any():
            return linked
        total, needed = total[np.ix_(*keep)], needed[np.ix_(*keep)]
        alive = [a[k] for a, k in zip(alive, keep, strict=True)]
        parts = []
        for side in (0, 1):
            place = np.full(len(rest[side]), -1)
            place[alive[side]] = np.arange(len(alive[side]))
            inside = (grams[side] >= start) & (grams[side] < start + NGRAM_BLOCK)
            r, c = rows[side][inside], grams[side][inside] - start
            rest[side] = rest[side] - np.bincount(r, minlength=len(rest[side]))
            block = np.zeros((len(alive[side]), min(NGRAM_BLOCK, len(common) - start)), np.float32)
            block[place[r][place[r] >= 0], c[place[r] >= 0]] = 1
            parts.append(block)
        total += parts[0] @ parts[1].T
    linked[np.ix_(*alive)] = total * (100.0 + percent) >= needed
    return linked


def _product(percent: int):
    """The task for a pair of cells: per class a link into its component here, and its number of linked documents."""

    def multiply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        leader, i, j = (k.as_py() for k in key)
        table = table.combine_chunks()
        doc, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(x, np.int64) for x in table["ngrams"].to_pylist()]
        cell = table["cell"].to_numpy()
        sides = [np.flatnonzero(cell == i), np.flatnonzero(cell == j)]
        root, links = np.arange(len(doc)), np.zeros(len(doc), np.int64)
        if len(sides[0]) and len(sides[1]):
            linked = overlaps([sets[k] for k in sides[0]], [sets[k] for k in sides[1]], percent)
            if i == j:
                np.fill_diagonal(linked, False)
            # A pair that also meets under a smaller leader is counted there.
            leaders = [np.array([x for x in ls if x < leader], np.int64) for ls in table["leaders"].to_pylist()]
            smaller = np.unique(np.concatenate(leaders))
            member = np.zeros((len(doc), len(smaller)), np.float32)
            for k, own in enumerate(leaders):
                member[k, np.searchsorted(smaller, own)] = 1
            first = linked & (member[sides[0]] @ member[sides[1]].T == 0)
            links[sides[0]] += first @ copies[sides[1]]
            if i != j:
                links[sides[1]] += copies[sides[0]] @ first
            # Smallest label over links until nothing changes.
            a, b = np.nonzero(linked)
            a, b = sides[0][a], sides[1][b]
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                root = root[root]
        found = (root != np.arange(len(doc))) | (links > 0)
        return pa.table({"a": doc[found], "b": doc[root[found]], "links": links[found]})

    return multiply


def linked_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Links between all documents by shared word n-grams, as one row per document.

    ``documents`` has a 64-bit ``doc_id`` and ``text``; A-Z are lower-cased and
    words are parted by ASCII white space.  Documents link when their sets of
    ``n``-word runs have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable by links, itself included) and ``n_links`` (documents
    it links with directly).  A null or blank text has an empty set and links
    with nothing.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = ngram_sets(part["text"], n)
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "size", "digest", "sketch"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = staged(texts.mapInArrow(sketches, "doc_id long, size long, digest binary, sketch array<long>"), "sketches")
    classes = sketched.where("size > 0").groupBy("size", "digest").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    classes = staged(classes, "classes")
    heads = sketched.select(F.col("doc_id").alias("rep"), "sketch").join(classes, "rep")

    holders = Window.partitionBy("ngram")
    shared = (
        heads.select("rep", "size", F.explode("sketch").alias("ngram"))
        .withColumn("holders", F.count("*").over(holders))
        .withColumn("leader", F.min(F.xxhash64("rep")).over(holders))
        .where("holders > 1")
        .groupBy("rep", "size", "leader")
        .agg(F.count("*").alias("shared"))
        .groupBy("rep", "size")
        .agg(F.sum("shared").alias("shared"), F.array_sort(F.collect_list(F.struct("shared", "leader"))).alias("leaders"))
        .withColumn("needed", F.least(F.lit(SHARED), F.ceil(F.col("size") * percent / 100)))
        .where("shared >= needed")
    )
    # Two linked classes share at least ``needed`` n-grams.  Each may leave the leaders of fewer than
    # half of them, those of its fewest n-grams, and the two still have a leader in common.
    spared = F.aggregate(
        "leaders",
        F.struct(F.lit(0).cast("long").alias("left"), F.array().cast("array<long>").alias("kept")),
        lambda done, x: F.struct(
            (done["left"] + x["shared"]).alias("left"),
            F.when(2 * (done["left"] + x["shared"]) < F.col("needed"), done["kept"]).otherwise(F.array_append(done["kept"], x["leader"])).alias("kept"),
        ),
        lambda done: done["kept"],
    )
    shared = shared.select("rep", "size", spared.alias("leaders"))
    shared = staged(shared, "sharing-classes")
    members = shared.select("rep", "size", F.explode("leaders").alias("leader"))
    groups = members.groupBy("leader").agg(F.count("*").alias("members"), F.ceil(F.sum(F.col("size") + DOCUMENT_COST) / CELL).alias("cells")).where("members > 1")
    places = (
        members.join(groups, "leader")
        .groupBy("rep")
        .agg(F.collect_list(F.struct("leader", "cells")).alias("groups"), F.array_sort(F.collect_list("leader")).alias("leaders"))
        .join(classes.select("rep", "copies"), "rep")
    )

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                packed = [s.tobytes() for s in ngram_sets(part["text"], n)]
                yield pa.record_batch([part["rep"], part["copies"], part["groups"], part["leaders"], pa.array(packed, pa.binary())], ["rep", "copies", "groups", "leaders", "ngrams"])

    sets = texts.join(places, texts["doc_id"] == places["rep"]).select("rep", "copies", "groups", "leaders", "text")
    schema = "rep long, copies long, groups array<struct<leader: long, cells: long>>, leaders array<long>, ngrams binary"
    cell = F.pmod(F.xxhash64(F.lit("cell"), "rep"), F.col("group.cells"))
    meetings = (
        sets.mapInArrow(ngrams, schema)
        .select("rep", "copies", "leaders", "ngrams", F.explode("groups").alias("group"))
        .select("*", cell.alias("cell"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("group.cells") - 1)).alias("other"))
        .select("rep", "copies", "leaders", "ngrams", "cell", "group.leader", F.least("cell", "other").alias("i"), F.greatest("cell", "other").alias("j"))
    )
    links = staged(meetings.groupBy("leader", "i", "j").applyInArrow(_product(percent), "a long, b long, links long"), "links")

    component = connected_components(links).withColumnRenamed("node", "rep")
    counted = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    found = classes.join(component, "rep", "left").join(counted, "rep", "left")
    found = found.select("size", "digest", F.coalesce("component", "rep").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "size", "digest").join(found, ["size", "digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
