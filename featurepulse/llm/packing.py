"""Packing tokenized documents into fixed-length training sequences.

Each task keeps a fixed number of open windows.  A document fills whole windows
first; its rest goes to the open window that it fills best.  When no window has
room, the fullest one is topped up with the start of the rest and closed.  At the
end of a partition the open windows are poured together, and what is left (less
than one window per partition) is merged across partitions in small groups.  So
only one sequence per group of partitions needs padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged
from featurepulse.llm.textbytes import joined, slices, word_table, words

ID_BYTES = 4
_CACHED_WORDS = 1_000_000
_SLICE_BYTES = 1 << 20
_WORDS = word_table()
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


class WordTokenizer:
    """Token ids of whole texts from a lower-casing tokenizer whose tokens never span white space.

    Ids are looked up per white-space separated word, by the word's 64-bit hash;
    each worker remembers the words it met, up to a fixed number.  New words of
    letters only are encoded together: each ends with the one token that carries
    the end-of-word mark.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._stop = {c: self._single([c])[0] for c in ",."}
        self._forget()

    def _forget(self) -> None:
        # Sorted word hashes; the ids of word k are ids[firsts[k] : firsts[k] + sizes[k]].
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self._firsts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _single(self, words: list[str]) -> list[bytes]:
        return [array("I", c.ids).tobytes() for c in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> list[bytes]:
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1 if len(ids) else ids
        if len(ends) != len(words):
            return self._single(words)
        data, cuts = ids.tobytes(), [0, *(ends * ID_BYTES).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _coded(self, new: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        listed = [raw.decode("utf-8", "replace") for raw in new]
        stems = [w[:-1] if w[-1] in self._stop else w for w in listed]
        plain = list({s for s in stems if s.isalpha()})
        coded = dict(zip(plain, self._letters(plain), strict=True))
        others = [w for w, s in zip(listed, stems, strict=True) if s not in coded]
        rest = iter(self._single(others))
        return [(coded[s] if s == w else coded[s] + self._stop[w[-1]]) if s in coded else next(rest) for w, s in zip(listed, stems, strict=True)]

    def _learn(self, hashes: np.ndarray, new: list[bytes]) -> None:
        coded = self._coded(new)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // ID_BYTES
        firsts = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.append(self._ids, np.frombuffer(b"".join(coded), "<u4"))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._firsts, self._sizes = np.insert(self._firsts, at, firsts), np.insert(self._sizes, at, sizes)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        # Marks of special tokens are told apart by case, everything else is not.
        data, starts = joined(pa.array([t if b"<|" in t else t.lower() for t in texts], pa.binary()))
        found = words(data, starts, _WORDS)
        distinct, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > _CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        new = np.append(self._hashes, 0)[at] != distinct
        new |= at == len(self._hashes)
        if new.any():
            spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in spans])
        known = np.searchsorted(self._hashes, distinct)[word]
        sizes = self._sizes[known]
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(self._firsts[known] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (ends[found.firsts] * ID_BYTES).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file; the words it has learned serve all its tasks."""
    return WordTokenizer(path)


@dataclass
class Piece:
    """Consecutive ids of one document; ``start`` counts its ids before them."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[: n * ID_BYTES]),
            Piece(self.doc_id, self.start + n, self.doc_tokens, self.ids[n * ID_BYTES :]),
        )


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece)


class Packer:
    """Best-fit packing with at most ``open_windows`` unfinished windows."""

    def __init__(self, size: int, open_windows: int):
        self.size, self.limit = size, open_windows
        self.open: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Place a piece, cutting it where needed; yields the windows that became full."""
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield Window([full], self.size)
        while len(piece):
            fitting = [w for w in self.open if w.used + len(piece) <= self.size]
            if fitting or len(self.open) < self.limit:
                best = max(fitting, key=lambda w: w.used, default=None)
                if best is None:
                    self.open.append(best := Window())
                best.add(piece)
                if best.used == self.size:
                    self.open.remove(best)
                    yield best
                return
            fullest = max(self.open, key=lambda w: w.used)
            head, piece = piece.cut(self.size - fullest.used)
            fullest.add(head)
            self.open.remove(fullest)
            yield fullest

    def rest(self) -> Iterator[Window]:
        """Pour the open windows together; all but the last one come out full."""
        last = Window()
        for piece in [p for w in sorted(self.open, key=lambda w: -w.used) for p in w.pieces]:
            while last.used + len(piece) > self.size:
                head, piece = piece.cut(self.size - last.used)
                if len(head):
                    last.add(head)
                yield last
                last = Window()
            last.add(piece)
        self.open = []
        if last.used:
            yield last


def _rows(window: Window, sequence_id: int, unfilled: bool = False) -> list[tuple]:
    rows, offset = [], 0
    for p in window.pieces:
        rows.append((p.doc_id, p.start, len(p), p.doc_tokens, sequence_id, offset, p.ids, unfilled))
        offset += len(p)
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, length, doc_tokens, sequence_id, offset, ids, unfilled = zip(*rows, strict=True) if rows else [()] * 8
    numbers = {"doc_id": doc_id, "start": start, "length": length, "doc_tokens": doc_tokens, "sequence_id": sequence_id, "offset": offset}
    ends = np.cumsum([0, *length]).astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
    columns = {n: pa.array(v, pa.int64()) for n, v in numbers.items()} | {"ids": lists, "unfilled": pa.array(unfilled, pa.bool_())}
    return pa.RecordBatch.from_pydict(columns)


def packed(
    documents: DataFrame,
    tokenizer_path: str,
    size: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    merged_partitions: int = 256,
) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``size`` tokens.

    ``documents`` has a 64-bit ``doc_id`` and ``text``.  A document is its ids
    followed by ``end_id``; a null or blank text is ``end_id`` alone.  One row
    per piece: its place in the document and in its sequence, and its ``ids``.
    The pieces of a ``sequence_id`` in order of ``offset`` are a training
    sequence.  Repeated ``doc_id`` are packed as documents of their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = tokenizer_of(tokenizer_path), Packer(size, open_windows)
        partition, done = TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(ID_BYTES, "little")

        for batch in batches:
            for part in slices(batch, limit=_SLICE_BYTES):
                rows = []
                texts = [t or b"" for t in part["text"].cast(pa.binary()).to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(texts), strict=True):
                    piece = Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end)
                    for window in packer.place(piece):
                        rows += _rows(window, partition << 33 | done << 1)
                        done += 1
                yield _batch(rows)
        rows = []
        for window in packer.rest():
            rows += _rows(window, partition << 33 | done << 1, unfilled=window.used < size)
            done += 1
        yield _batch(rows)

    def merge(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        left = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        packer = Packer(size, 1)
        packer.open = [Window([Piece(p["doc_id"], p["start"], p["doc_tokens"], np.array(p["ids"], "<i4").tobytes()) for p in left])]
        rows = [r for k, w in enumerate(packer.rest()) for r in _rows(w, int(key[0].as_py()) << 33 | k << 1 | 1)]
        return pa.Table.from_batches([_batch(rows)]).drop_columns("unfilled")

    pieces = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, f"{_PIECES}, unfilled boolean"), "packed-pieces")
    # A group holds less than one sequence from each of merged_partitions partitions.
    group = F.floor(F.shiftright("sequence_id", 33) / merged_partitions)
    left = pieces.where("unfilled").groupBy(group)
    return pieces.where("NOT unfilled").drop("unfilled").unionByName(left.applyInArrow(merge, _PIECES))
