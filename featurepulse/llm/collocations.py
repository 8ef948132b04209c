"""Phrases whose words occur together far more often than by chance, per language.

A phrase of 2 to 5 words is scored by its weakest cut: its count times all words
of the language, over the counts of the two parts.  A part never occurs less
often than the phrase, so no phrase scores more than (all words) / (count of its
first word).  Growth is therefore best first: phrases are grown from the rarest
frequent words on, and a language is done once ``most`` surviving phrases score
higher than any phrase from the words not yet expanded could.  The frontier moves
in a few large steps, since each step reads the corpus.

Tasks see the corpus as lists of 64-bit word hashes, in which rare words and piece
ends are gaps.  What they need to know of the corpus, such as which pairs are
frequent, reaches them as a bit set of fixed size.  Its errors only let through
phrases whose exact count then rules them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged
from featurepulse.llm.textbytes import LOWER, SPACE, joined, mixed, slices, word_table, words

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 5
BITS = 1 << 26
READ_BYTES = 1 << 21
TOKENS_AT_ONCE = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
SCALE = 1000
RESULT = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, object, np.ndarray]:
    """Bytes, words, and the number of piece ends before each word, of the texts of a batch."""
    data, starts = joined(part["text"], b"\n")
    data = LOWER[data]
    found = words(data, starts, word_table(PIECE_ENDS, SPACE))
    ends = np.zeros(256, bool)
    ends[list(PIECE_ENDS)] = True
    return data, found, np.cumsum(ends[data], dtype=np.int64)[found.starts] if len(found.starts) else np.zeros(0, np.int64)


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as strings."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places].tobytes())]).cast(pa.string())


def word_counts(documents: DataFrame) -> DataFrame:
    """(lang, word, hash, f): how often each word occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=READ_BYTES):
                data, found, _ = _tokens(part)
                codes = part["lang"].dictionary_encode()
                owner = codes.indices.to_numpy()[found.owner]
                for k, lang in enumerate(codes.dictionary.to_pylist()):
                    at = np.flatnonzero(owner == k)
                    hashes, first, n = np.unique(found.hashes[at], return_index=True, return_counts=True)
                    texts = _cut(data, found.starts[at[first]], found.ends[at[first]])
                    yield pa.record_batch([pa.array([lang] * len(hashes), pa.string()), texts, pa.array(hashes.view(np.int64)), pa.array(n)], ["lang", "word", "hash", "f"])

    counted = documents.mapInArrow(count, "lang string, word string, hash long, f long")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("f").alias("f"))


def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _seeds(langs: pa.Array) -> np.ndarray:
    codes = langs.dictionary_encode()
    return np.array([_seed(x) for x in codes.dictionary.to_pylist()], np.uint64)[codes.indices.to_numpy()]


def _grown(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word; a phrase of none has the key of its language."""
    return mixed(key * _STEP + word)


def phrase_keys(phrases: DataFrame) -> DataFrame:
    """``phrases`` (lang, words) with the ``key`` that tasks know them by."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, key = batch["words"], _seeds(batch["lang"])
            sizes, flat = pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            for k in range(sizes.max(initial=0)):
                rows = np.flatnonzero(sizes > k)
                key[rows] = _grown(key[rows], flat[starts[rows] + k])
            yield pa.record_batch([batch["lang"], lists, pa.array(key.view(np.int64))], ["lang", "words", "key"])

    return phrases.select("lang", "words").mapInArrow(add, "lang string, words array<long>, key long")


def bit_set(keys: DataFrame) -> np.ndarray:
    """The ``key`` values as a bit set of ``BITS`` bits, whatever their number."""
    slot = F.pmod("key", F.lit(BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        size = len(row.bits)
        out[(row["at"] - 1) * size : row["at"] * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys % np.uint64(BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _sequences(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, words): each text as word hashes, with 0 for rare words and between pieces."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=READ_BYTES):
                _, found, piece = _tokens(part)
                keys = _grown(_seeds(part["lang"])[found.owner], found.hashes)
                known = np.where(_holds(shared.value, keys), found.hashes, np.uint64(0))
                # A gap goes before the first word of each piece; gaps in a row become one.
                fresh = np.flatnonzero(np.diff(piece, prepend=-1))
                flat, owner = np.insert(known, fresh, 0), np.insert(found.owner, fresh, found.owner[fresh])
                keep = np.ones(len(flat), bool)
                keep[1:] = (flat[1:] != 0) | (flat[:-1] != 0)
                cuts = np.searchsorted(owner[keep], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([part["lang"], pa.ListArray.from_arrays(cuts, flat[keep].view(np.int64))], ["lang", "words"])

    return documents.mapInArrow(convert, "lang string, words array<long>")


def _read(batches: Iterator[pa.RecordBatch], langs: set[str]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(languages, language of each place, word hashes) of about ``TOKENS_AT_ONCE`` words at a time, with gaps at both ends."""
    for batch in batches:
        batch = batch.filter(pc.is_in(batch["lang"], pa.array(sorted(langs), pa.string())))
        ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy()) if batch.num_rows else []
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOKENS_AT_ONCE, "right")))
            part, at = batch.slice(at, stop - at), stop
            codes = part["lang"].dictionary_encode()
            owner = np.repeat(codes.indices.to_numpy(), pc.list_value_length(part["words"]).to_numpy())
            flat = part["words"].flatten().to_numpy().view(np.uint64)
            # Room for the words after a place and the one before it.
            yield codes.dictionary, np.pad(owner, (1, LONGEST)), np.pad(flat, (1, LONGEST))


def _starts(dictionary: pa.Array, owner: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that hold a word, and the key of the one-word phrase there."""
    places = np.flatnonzero(flat)
    seeds = np.array([_seed(x) for x in dictionary.to_pylist()], np.uint64)
    return places, _grown(seeds[owner[places]], flat[places])


def frequent_pairs(sequences: DataFrame, langs: set[str], expanded: np.ndarray, least: int) -> DataFrame:
    """Keys of word pairs that start with an expanded word and occur at least ``least`` times."""
    shared = sequences.sparkSession.sparkContext.broadcast(expanded)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dictionary, owner, flat in _read(batches, langs):
            places, keys = _starts(dictionary, owner, flat)
            ok = (flat[places + 1] != 0) & _holds(shared.value, keys)
            found, n = np.unique(_grown(keys[ok], flat[places[ok] + 1]), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return sequences.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def _grouped(batches: Iterator[pa.RecordBatch], langs: set[str], longest: int, bits: np.ndarray, grow: bool) -> Iterator[pa.RecordBatch]:
    """Counts and neighbours of the phrases of 2 to ``longest`` words in ``bits``, or with ``grow`` of those that start with a pair in it."""
    for dictionary, owner, flat in _read(batches, langs):
        places, keys = _starts(dictionary, owner, flat)
        for k in range(2, longest + 1):
            ok = flat[places + k - 1] != 0
            places, keys = places[ok], _grown(keys[ok], flat[places[ok] + k - 1])
            at, key = places, keys
            if k == 2 or not grow:
                picked = _holds(bits, keys)
                at, key = places[picked], keys[picked]
                if grow:
                    places, keys = at, key
            if not len(at):
                continue
            order = np.argsort(key, kind="stable")
            at, key = at[order], key[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            phrase = flat[at[first][:, None] + np.arange(k)].view(np.int64)
            before, after = flat[at - 1].view(np.int64), flat[at + k].view(np.int64)
            ends = [f.reduceat(x, first) for x in (before, after) for f in (np.minimum, np.maximum)]
            lists = pa.ListArray.from_arrays(np.arange(0, phrase.size + 1, k, dtype=np.int32), phrase.ravel())
            names = pc.take(dictionary, pa.array(owner[at[first]]))
            counts = np.diff(np.append(first, len(key)))
            yield pa.record_batch([names, lists, *map(pa.array, (counts, *ends))], ["lang", "words", "f", "before_min", "before_max", "after_min", "after_max"])


_GROUPED = "lang string, words array<long>, f long, before_min long, before_max long, after_min long, after_max long"


def grown_phrases(sequences: DataFrame, langs: set[str], pairs: np.ndarray, least: int) -> DataFrame:
    """Phrases that start with a pair in ``pairs`` and occur at least ``least`` times.

    Columns: lang, words, f, and ``contained``: whether one and the same word
    always stands before, or always after the phrase, so that a longer phrase
    occurs just as often.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(pairs)
    found = sequences.mapInArrow(lambda b: _grouped(b, langs, LONGEST, shared.value, grow=True), _GROUPED)

    def same(side: str) -> Column:
        low, high = F.min(f"{side}_min"), F.max(f"{side}_max")
        return (low == high) & (low != 0)

    longer = F.size("words") < LONGEST
    return (
        found.groupBy("lang", "words")
        .agg(F.sum("f").alias("f"), (same("before") | same("after")).alias("always"))
        .where(F.col("f") >= least)
        .select("lang", "words", "f", (F.col("always") & longer).alias("contained"))
    )


def counts_of(sequences: DataFrame, langs: set[str], phrases: DataFrame) -> DataFrame:
    """(lang, words, f) of given phrases of two or more words."""
    shared = sequences.sparkSession.sparkContext.broadcast(bit_set(phrase_keys(phrases)))
    found = sequences.mapInArrow(lambda b: _grouped(b, langs, LONGEST - 1, shared.value, grow=False), _GROUPED)
    return found.groupBy("lang", "words").agg(F.sum("f").alias("f")).join(phrases, ["lang", "words"], "left_semi")


def scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with ``score``, ``l`` and ``r`` of the lowest-scoring cut, and ``n``."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, F.lit(LONGEST)).alias("tail"))
    left = parts.select("lang", F.col("words").alias("head"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("words").alias("tail"), F.col("f").alias("r"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    score = F.call_function("div", exact("f") * exact("n") * SCALE, exact("l") * exact("r"))
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    joined_cuts = cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).join(totals, "lang")
    return joined_cuts.groupBy("lang", "words").agg(cut, F.first("f").alias("a"), F.first("n").alias("n")).select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r")


def collocations(documents: DataFrame, most: int = 2000, least: int = 100, first_step: int = 64) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language, as (lang, rank, phrase, a, l, r, n, score).

    Text is lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    phrases never cross pieces.  A phrase needs ``least`` occurrences, overlapping
    ones included.  One that a longer phrase of up to five words contains in all its
    occurrences is left out.  a, l, r and n count the phrase, the two parts of its
    lowest-scoring cut, and all words of the language.  Equal scores go by a, then
    by the bytes of the phrase.  A null text is empty, a null language is ``und``; repeated
    rows count as often as they occur.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = staged(word_counts(texts), "word-counts")
    totals = staged(counted.groupBy("lang").agg(F.sum("f").alias("n"), F.max("f").alias("top")), "word-totals")
    vocabulary = counted.where(F.col("f") >= least).select("lang", F.array("hash").alias("words"), "f")
    sequences = staged(_sequences(texts, bit_set(phrase_keys(vocabulary))), "word-sequences")

    # One row per language.
    open_langs = {r.lang: r.top for r in totals.where(F.col("top") >= least).collect()}
    phrases = spark.createDataFrame([], "lang string, words array<long>, f long, contained boolean")
    last, reach, results = 0, least * first_step, []
    while open_langs:
        langs = set(open_langs)
        fresh = vocabulary.where(F.col("lang").isin(langs) & (F.col("f") > last) & (F.col("f") <= reach))
        pairs = frequent_pairs(sequences, langs, bit_set(phrase_keys(fresh)), least)
        grown = grown_phrases(sequences, langs, bit_set(pairs), least)
        # A bit shared with an older pair can bring a phrase in twice.
        phrases = phrases.where(F.col("lang").isin(langs)).unionByName(grown).dropDuplicates(["lang", "words"])
        phrases = staged(phrases, "phrases")

        alive = phrases.where(~F.col("contained"))
        tails = F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.slice("words", k, LONGEST))
        uncounted = (
            alive.where(F.size("words") > 2)
            .select("lang", F.explode(tails).alias("words"))
            .distinct()
            .join(phrases, ["lang", "words"], "left_anti")
        )
        uncounted = staged(uncounted, "uncounted-parts")
        parts = phrases.select("lang", "words", "f").unionByName(vocabulary)
        if not uncounted.isEmpty():
            parts = parts.unionByName(counts_of(sequences, langs, uncounted))
        found = staged(scored(alive, parts, totals.select("lang", "n")), "scored-phrases")

        # No phrase from a word not yet expanded scores more than this.
        bound = F.call_function("div", F.col("n") * SCALE, F.lit(reach + 1))
        enough = found.where(F.col("score") > bound).groupBy("lang").count().where(F.col("count") >= most).collect()
        settled = {r.lang for r in enough} | {lang for lang, top in open_langs.items() if top <= reach}
        results.append(found.where(F.col("lang").isin(settled)))
        open_langs = {lang: top for lang, top in open_langs.items() if lang not in settled}
        last, reach = reach, min(reach * (reach // least) ** 2, 1 << 50)
    return _best(reduce(DataFrame.unionByName, results), counted, most) if results else spark.createDataFrame([], RESULT)


def _best(found: DataFrame, counted: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, with their text."""
    words_at = found.select("lang", "words", F.posexplode("words").alias("at", "hash")).join(counted.select("lang", "hash", "word"), ["lang", "hash"])
    texts = words_at.groupBy("lang", "words").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of 64 parts first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.hash("words"), F.lit(64))).orderBy(*order)
    first = found.join(texts, ["lang", "words"]).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
