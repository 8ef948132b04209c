"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is bound into
one vector: the element-wise product of its letters' vectors, the first rotated
twice and the second once, so that order counts.  A text is the sum (bundle) of
its trigram vectors, a language the bundle of its training texts.  A text gets
the language with the largest cosine.

Trigrams run over lower-case letters with one blank at each word boundary;
digits and punctuation count as boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurepulse.llm.textbytes import SLICE_BYTES, slices

DIMENSIONS = 1024
GRAMS_AT_ONCE = 256
SMALL = 1 << 22
TEXTS_AT_ONCE = 4096
UNDETERMINED = "und"
_BLANK = 32


@cache
def _letter_table() -> np.ndarray:
    """Per code point its lower-case letter, or a blank for anything that is no letter."""
    table = np.arange(0x110000, dtype=np.int32)
    table[~np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)] = _BLANK
    for c in range(0x3000):
        if table[c] != _BLANK and len(low := chr(c).lower()) == 1:
            table[c] = ord(low)
    return table


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([code, DIMENSIONS]).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of each number among them; without sorting if the numbers are small."""
    if numbers.max() >= SMALL:
        return np.unique(numbers, return_inverse=True)
    present = np.flatnonzero(np.bincount(numbers))
    place = np.zeros(present[-1] + 1, np.int64)
    place[present] = np.arange(len(present))
    return present, place[numbers]


def bundled(texts: pa.Array, group: np.ndarray | None = None, groups: int = 0) -> np.ndarray:
    """The sum of the trigram vectors of each text, or of all texts in each of ``groups`` if ``group`` tells theirs.

    Trigrams are taken in blocks that fit a processor's cache, so that texts in scripts with very many of them need
    no more memory.
    """
    texts = [t or "" for t in texts.to_pylist()]
    n = len(texts) if group is None else groups
    sums = np.zeros((n, DIMENSIONS), np.float32)
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts) + 1), [len(t) + 1 for t in texts] + [1])[: len(codes) - 1]
    owner = np.append(0, owner)
    letters = _letter_table()[codes]
    keep = letters != _BLANK
    keep[1:] |= letters[:-1] != _BLANK
    keep[0] = True
    letters, owner = letters[keep], owner[keep]
    middle = np.flatnonzero(letters[1:-1] != _BLANK) + 1
    if not len(middle):
        return sums
    alphabet, ids = _distinct(letters)
    size = len(alphabet)
    third = np.stack([_letter_vector(int(c)) for c in alphabet])
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    grams = (ids[middle - 1] * size + ids[middle]) * size + ids[middle + 1]
    present, column = _distinct(grams)
    # Counts per (trigram, row of the sums), by trigram.
    rows = owner[middle] if group is None else group[owner[middle]]
    cells, place = _distinct(column * n + rows)
    counts = np.bincount(place)
    gram, row = np.divmod(cells, n)
    starts = np.searchsorted(gram, np.arange(len(present) + 1))
    for at in range(0, len(present), GRAMS_AT_ONCE):
        block = present[at : at + GRAMS_AT_ONCE]
        # Neighbours in a block mostly share their first two letters.
        pairs, pair = np.unique(block // size, return_inverse=True)
        bound = (first[pairs // size] * second[pairs % size])[pair]
        bound *= third[block % size]
        cut = slice(starts[at], starts[at + len(block)])
        held, place = np.unique(row[cut], return_inverse=True)
        table = np.zeros((len(held), len(block)), np.float32)
        table[place, gram[cut] - at] = counts[cut]
        sums[held] += table @ bound
    return sums


def _parts(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, limit=limit):
        yield from (part.slice(at, TEXTS_AT_ONCE) for at in range(0, part.num_rows, TEXTS_AT_ONCE))


def prototypes(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Sorted languages and their bundled unit vectors, from ``text`` and non-null ``lang``.

    Every row counts.  Tasks bundle their rows per language; only these
    fixed-length sums are shuffled, and one vector per language reaches the
    caller.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            # Texts are added up per language before any vector is made, so larger parts take less work.
            for part in _parts(batch, 4 * SLICE_BYTES):
                codes = part["lang"].dictionary_encode()
                names = codes.dictionary.to_pylist()
                for name, total in zip(names, bundled(part["text"], codes.indices.to_numpy(), len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + np.rint(total).astype(np.int64)
        for name, total in sums.items():
            yield pa.record_batch([pa.array([name]), pa.array([total.tolist()], pa.list_(pa.int64()))], ["lang", "total"])

    rows = (
        documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("text", "lang")
        .mapInArrow(bundles, "lang string, total array<long>")
        .select("lang", F.posexplode("total").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("total"))
        .orderBy("lang")
        .collect()
    )
    found = [(r["lang"], np.array(r["total"], np.float64)) for r in rows]
    found = [(name, v / length) for name, v in found if (length := np.linalg.norm(v))]
    return [name for name, _ in found], np.array([v for _, v in found], np.float32).reshape(-1, DIMENSIONS)


def identified(documents: DataFrame, languages: list[str], vectors: np.ndarray, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine with the language's vector (at least 0).

    Columns of ``documents`` named in ``carry`` follow ``doc_id`` unchanged.

    Each row of ``documents`` gives one row.  A text that is null or has no
    letters, or any text when no language was learned, is ``und`` with score 0.
    Equal cosines go to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast((languages, vectors))

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, profiles = shared.value
        names = np.array([*names, UNDETERMINED], object)
        for batch in batches:
            for part in _parts(batch):
                own = bundled(part["text"])
                length = np.linalg.norm(own, axis=1)
                known = (length > 0) & (len(profiles) > 0)
                cosine = own @ profiles.T / np.maximum(length, 1e-9)[:, None] if len(profiles) else np.zeros((len(own), 1))
                best = np.where(known, cosine.argmax(axis=1), len(names) - 1)
                value = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype(np.float64)
                found = [pa.array(names[best], pa.string()), pa.array(value)]
                yield pa.record_batch([*(part[c] for c in kept), *found], [*kept, "lang_pred", "score"])

    kept = ["doc_id", *carry]
    schema = StructType(documents.select(*kept).schema.fields).add("lang_pred", "string").add("score", "double")
    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(predictions, schema)


def with_predicted_language(documents: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predicted language of every document, learned from the other folds.

    Documents whose ``crc32`` of the id as text leaves ``held_out_fold`` modulo
    ``folds`` take no part in learning, so accuracy can be measured on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    languages, vectors = prototypes(documents.where(~held_out))
    return identified(documents, languages, vectors).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
