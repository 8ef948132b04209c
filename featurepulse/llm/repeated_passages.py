"""Removing passages that occur more than once in a corpus.

Every byte inside a string of ``length`` bytes that also starts anywhere else goes.
Such strings are found with a suffix array that is sparse where it can be:

1. The anchor of a window of ``length`` bytes is the place of its smallest
   ``GRAM``-byte hash, so equal windows have anchors at equal places.  Neighbouring
   windows with one anchor form a run, whose bytes are a block.  Only windows whose
   anchor bytes occur twice can be equal.  Where a whole block occurs twice, all its
   windows do.
2. What remains are blocks that share anchor bytes with other blocks, mostly at the
   edges of a repeated passage.  One of each kind takes part with its windows, as
   suffixes of the text.  Tasks settle windows that are equal among their own and send
   one of each to buckets: sampled splitters cut the range of their leading bytes.
3. Every bucket sorts its suffixes by leading bytes, then by a hash of the window,
   and compares neighbours.  Splitters part different keys only, so equal windows
   never lie on two sides of a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from featurepulse.llm.staging import staged
from featurepulse.llm.textbytes import SpanHasher, joined, slices

GRAM = 100
BUCKET_WINDOWS = 2_000_000
HELD_WINDOWS = 1_000_000
# An anchor's hash and its place share 64 bits; texts up to 256 MB have room for theirs.
_PLACE = np.uint64((1 << 28) - 1)
_SIGN = np.uint64(1 << 63)
STRETCH = 1 << 16


def anchor_runs(hasher: SpanHasher, text_starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor, and first and last window start of every run of windows with one anchor.

    ``text_starts`` is that of ``joined`` with a separator of one byte; no window
    holds a separator.
    """
    grams = hasher.windows(GRAM)
    width = length - GRAM + 1
    if len(grams) < width:
        return (np.zeros(0, np.int64),) * 4
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(grams) - width + 1], least[width - span :])
    anchor = (least & _PLACE).astype(np.int64)
    change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    ends = np.clip(text_starts[1:] - length, 0, len(anchor))
    breaks = np.unique(np.concatenate([[0], change, np.minimum(text_starts, len(anchor)), ends, [len(anchor)]]))
    first, last = breaks[:-1], breaks[1:] - 1
    owner = np.searchsorted(text_starts, first, "right") - 1
    inside = first + length < text_starts[owner + 1]
    first, last, owner = first[inside], last[inside], owner[inside]
    return owner, anchor[first], first, last


def _runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, starts = joined(part["text"])
                if len(data) > int(_PLACE):
                    raise ValueError(f"a text has {len(data)} bytes; at most {int(_PLACE)} can be compared")
                hasher = SpanHasher(data)
                owner, anchor, first, last = anchor_runs(hasher, starts, length)
                gram, block = hasher.of(anchor, anchor + GRAM), hasher.of(first, last + length)
                # Copies of a block that meet here share a row, so a block with very many copies stays a few rows.
                order = np.lexsort((gram, block))
                gram, block = gram[order], block[order]
                new = np.ones(len(order), bool)
                new[1:] = (gram[1:] != gram[:-1]) | (block[1:] != block[:-1])
                text_key = part["text_key"].take(pa.array(owner[order]))
                run = pa.array(((first - starts[owner]) << 7 | (last - first))[order])
                heads, others = np.flatnonzero(new), pa.array(~new)
                sizes = np.diff(np.append(heads, len(order))) - 1
                yield pa.record_batch(
                    [
                        pa.array(gram[heads].view(np.int64)),
                        pa.array(block[heads].view(np.int64)),
                        text_key.take(pa.array(heads)),
                        run.take(pa.array(heads)),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                            pa.StructArray.from_arrays([text_key.filter(others), run.filter(others)], ["text_key", "run"]),
                            mask=pa.array(sizes == 0),
                        ),
                    ],
                    ["gram", "block", "text_key", "run", "copies"],
                )

    return runs


def _window_keys(data: np.ndarray, hasher: SpanHasher, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of windows: four leading bytes and half a hash of the window, then the other half."""
    lead = np.zeros(len(starts), np.uint64)
    for k in range(4):
        lead = lead << np.uint64(8) | data[starts + k]
    full = hasher.of(starts, starts + length)
    return lead << np.uint64(32) | full >> np.uint64(32), full.astype(np.uint32)


def _sorted_windows(keys: np.ndarray, rests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of windows by key, which of them open a run of equal ones, and which are not alone in theirs."""
    order = np.lexsort((rests, keys))
    same = (keys[order][1:] == keys[order][:-1]) & (rests[order][1:] == rests[order][:-1])
    opens = np.append(True, ~same)[: len(order)]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return order, opens, twice


def _packed(held: list[tuple[np.ndarray, ...]], splitters: np.ndarray) -> pa.RecordBatch:
    """One window of each kind per bucket, and in a row of its own every window that has an equal one here."""
    windows = [np.concatenate(column) for column in zip(*held, strict=True)]
    order, opens, twice = _sorted_windows(*windows[:2])
    one, known = ([column[order[chosen]] for column in windows] for chosen in (opens, twice))
    buckets, cuts = np.unique(np.searchsorted(splitters, one[0], "right"), return_index=True)
    cuts = [*cuts.tolist(), len(one[0])]
    packed = [[column[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for column in one]
    if len(known[0]):
        # A negative number marks windows that need no comparison; it spreads them over tasks.
        buckets = np.append(buckets, -1 - (int(known[2].min()) & (1 << 62) - 1))
        for column, values in zip(packed, (b"", b"", known[2].tobytes(), known[3].tobytes()), strict=True):
            column.append(values)
    return pa.record_batch([pa.array(buckets, pa.int64()), *(pa.array(c, pa.binary()) for c in packed)], ["bucket", "keys", "rests", "owners", "starts"])


def _suffixes(length: int, splitters: np.ndarray):
    """Windows of the requested runs, packed by bucket.

    Equal windows are found here first, among ``HELD_WINDOWS`` at a time, and only
    one of them goes on.  So what a bucket gets of a passage with very many copies
    is bounded by the number of tasks.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        count = 0
        for batch in batches:
            for part in slices(batch, limit=1 << 21):
                data, text_starts = joined(part["text"])
                hasher = SpanHasher(data)
                runs = part["runs"]
                run = runs.flatten().to_numpy()
                text = np.repeat(np.arange(part.num_rows), np.diff(runs.offsets.to_numpy()))
                size = (run & 127) + 1
                nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start = np.repeat(run >> 7, size) + nth
                text = np.repeat(text, size)
                key, rest = _window_keys(data, hasher, start + text_starts[text], length)
                held.append((key, rest, part["text_key"].to_numpy()[text], start.astype(np.uint32)))
                count += len(key)
                if count >= HELD_WINDOWS:
                    yield _packed(held, splitters)
                    held, count = [], 0
        if count:
            yield _packed(held, splitters)

    return suffixes


def _repeated(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Windows of a bucket that occur at least twice, as their starts per text."""
    kinds = {"keys": np.uint64, "rests": np.uint32, "owners": np.int64, "starts": np.uint32}
    keys, rests, owners, starts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in kinds.items())
    if key[0].as_py() >= 0:
        order, _, twice = _sorted_windows(keys, rests)
        owners, starts = owners[order[twice]], starts[order[twice]]
    order = np.argsort(owners, kind="stable")
    owners, starts = owners[order], starts[order]
    texts, at = np.unique(owners, return_index=True)
    cuts = [*at.tolist(), len(owners)]
    return pa.table({"text_key": texts, "starts": pa.array([starts[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def _cut(length: int, columns: list[str]):
    """Each text without the bytes that its repeated windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 22):
                rows = []
                for text, runs, lists in zip(part["text"].cast(pa.binary()).to_pylist(), part["runs"], part["starts"].to_pylist(), strict=True):
                    run = runs.values.to_numpy() if runs.is_valid else np.zeros(0, np.int64)
                    single = np.frombuffer(b"".join(lists or []), np.uint32).astype(np.int64)
                    if not len(run) + len(single):
                        rows.append((len(text), 0, 0, text))
                        continue
                    data = np.frombuffer(text, np.uint8)
                    edge = np.zeros(len(data) + 2, np.int32)
                    np.add.at(edge, np.concatenate([run >> 7, single]) + 1, 1)
                    np.subtract.at(edge, np.concatenate([(run >> 7) + (run & 127), single]) + length + 1, 1)
                    covered = np.cumsum(edge) > 0
                    spans = int((covered[1:] & ~covered[:-1]).sum())
                    kept = data[~covered[1:-1]].tobytes()
                    rows.append((len(text), len(text) - len(kept), spans, kept))
                sizes, removed, spans, kept = zip(*rows, strict=True)
                counts = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
                yield pa.record_batch([*(part[c] for c in columns), *counts, pa.array(kept, pa.binary())], [*columns, "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def _splitters(documents: DataFrame, length: int, buckets: int) -> np.ndarray:
    """Keys that cut the windows of all texts into about equal parts; they balance buckets and decide nothing else.

    Tasks sample keys from one stretch of text per batch, so every part of the table has its say.
    """
    if buckets < 2:
        return np.zeros(0, np.uint64)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"][batch.num_rows // 2].as_py().encode()[:STRETCH] if batch.num_rows else b""
            data = np.frombuffer(text, np.uint8)
            starts = np.arange(0, len(data) - length + 1, 251)
            keys = _window_keys(data, SpanHasher(data), starts, length)[0] if len(starts) else np.zeros(0, np.uint64)
            # Spark's numbers are signed: with the first bit turned they sort alike.
            yield pa.record_batch([pa.array((keys ^ _SIGN).view(np.int64))], ["key"])

    long_texts = documents.where(F.octet_length("text") >= length).select("text")
    parts = [i / buckets for i in range(1, buckets)]
    cuts = long_texts.mapInArrow(sampled, "key long").agg(F.percentile_approx("key", parts, 10_000)).first()[0]
    return np.array(cuts or [], np.int64).view(np.uint64) ^ _SIGN


def without_repeats(documents: DataFrame, length: int = 200, carry: Sequence[str] = ()) -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that occurs elsewhere.

    Texts are UTF-8 bytes and strings never cross texts; another place in the
    same text counts as elsewhere, and so does a repeated row.  All copies go,
    the first included, judged on the texts as given.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left, one row per row of ``documents``.  A null text is
    empty, and one of 256 MB or more is an error.  ``length`` lies between 101 and 227.  Columns of ``documents`` named
    in ``carry`` follow ``doc_id`` unchanged.
    """
    if not GRAM < length < GRAM + 128:
        raise ValueError(f"length must lie between {GRAM + 1} and {GRAM + 127}")
    columns = ["doc_id", *carry]
    texts = documents.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    # Rows with equal id and text share a key: they are judged alike.
    texts = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))

    gram = Window.partitionBy("gram")
    block = Window.partitionBy("gram", "block")
    place = "struct<text_key: long, run: long>"
    runs = texts.select("text_key", "text").mapInArrow(_runs(length), f"gram long, block long, text_key long, run long, copies array<{place}>")
    copies = F.coalesce("copies", F.array().cast(f"array<{place}>"))
    runs = (
        runs.withColumn("same", F.sum(1 + F.size(copies)).over(block))
        .withColumn("nth", F.row_number().over(block.orderBy("text_key", "run")))
        .withColumn("mixed", F.min("block").over(gram) != F.max("block").over(gram))
        .where("same > 1 or mixed")
        .select("text_key", "run", "copies", (F.col("same") > 1).alias("whole"), (F.col("mixed") & (F.col("nth") == 1)).alias("asks"))
        .where("whole or asks")
    )
    runs = staged(runs, "shared-runs")
    windows = runs.where("asks").agg(F.sum(F.col("run").bitwiseAND(127) + 1)).collect()[0][0] or 0
    splitters = _splitters(texts, length, -(-windows // BUCKET_WINDOWS))

    asked = runs.where("asks").groupBy("text_key").agg(F.collect_set("run").alias("runs"))
    # All columns ride along so that both joins read one and the same shuffle of the texts.
    suffixes = texts.join(asked, "text_key").select(*columns, "text_key", "text", "runs")
    # A repeated task must hold the same windows together, so the order of texts is fixed.
    suffixes = suffixes.sortWithinPartitions("text_key").mapInArrow(_suffixes(length, splitters), "bucket long, keys binary, rests binary, owners binary, starts binary")
    repeated = suffixes.groupBy("bucket").applyInArrow(_repeated, "text_key long, starts binary")
    repeated = repeated.groupBy("text_key").agg(F.collect_list("starts").alias("starts"))
    places = runs.where("whole").select(F.inline(F.array_append(copies, F.struct("text_key", "run"))))
    whole = places.groupBy("text_key").agg(F.collect_set("run").alias("runs"))
    judged = texts.join(whole, "text_key", "left").join(repeated, "text_key", "left")
    schema = StructType(documents.select(*columns).schema.fields)
    for count in ("n_bytes", "n_removed", "n_spans"):
        schema.add(count, "long")
    return judged.select(*columns, "text", "runs", "starts").mapInArrow(_cut(length, columns), schema.add("kept", "binary"))
