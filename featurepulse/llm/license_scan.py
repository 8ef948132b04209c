"""Scanning texts for licence notices.

A generalised suffix automaton over the tokens of all licence templates reads
each text as a stream.  At every word it knows the longest run of words ending
there that occurs in some template (the matching statistics).  Runs that cannot
grow further are kept when long enough, chained in template order, and a
template counts as found when the chain covers enough of its words, among them
those that set it apart from similar licences.  Fixed phrases are counted besides, wherever their words stand together.

Words are lower-case letters, digits and any non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurepulse.llm.license_templates import TEMPLATES
from featurepulse.llm.textbytes import LOWER, joined, slices, word_table, words

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
_WORDS = word_table(base=bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def _word_hashes(text: str) -> np.ndarray:
    data, starts = joined(pa.array([text]))
    return words(LOWER[data], starts, _WORDS).hashes


def _marks(template: str) -> list[tuple[int, int]]:
    """First and last word of each part of a template in square brackets."""
    ends = np.cumsum([len(_word_hashes(part)) for part in re.split(r"[\[\]]", template)]).tolist()
    return [(a, b - 1) for a, b in zip(ends[::2], ends[1::2], strict=False)]


class SuffixAutomaton:
    """All word runs of several token sequences, each with the places where it ends."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for k, sequence in enumerate(sequences):
            last = 0
            for i, token in enumerate(sequence):
                last = self._extend(last, token)
                self.ends[last].append((k, i))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]].extend(self.ends[state])
        self.ends = [sorted(set(e)) for e in self.ends]
        self.ends[0] = []

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.length) - 1

    def _split(self, p: int, token: int) -> int:
        """The state of the longest run of ``p`` plus ``token``, cut off from longer ones if needed."""
        q = self.next[p][token]
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = short
        while p >= 0 and self.next[p].get(token) == q:
            self.next[p][token] = short
            p = self.link[p]
        return short

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and token not in self.next[p]:
            self.next[p][token] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, token)
        return new

    def runs(self, tokens: Sequence[int], shortest: int) -> list[tuple[int, int, int]]:
        """(end, length, state) of each matched run of at least ``shortest`` tokens that the next token ends."""
        found, state, length = [], 0, 0
        for i, token in enumerate(tokens):
            before = state, length
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            if length <= before[1] and before[1] >= shortest:
                found.append((i, before[1], before[0]))
        if length >= shortest:
            found.append((len(tokens), length, state))
        return found


class TemplateScan:
    """Finds templates in token streams; see the module description."""

    def __init__(self, templates: Mapping[str, Sequence[str]], shortest_run: int, largest_gap: int):
        pairs = [(label, _word_hashes(text)) for label, texts in sorted(templates.items()) for text in texts]
        self.labels = [label for label, _ in pairs]
        self.sizes = [len(h) for _, h in pairs]
        self.marks = [_marks(text) for _, texts in sorted(templates.items()) for text in texts]
        self.vocabulary = np.unique(np.concatenate([h for _, h in pairs]))
        self.automaton = SuffixAutomaton([np.searchsorted(self.vocabulary, h).tolist() for _, h in pairs])
        self.shortest_run, self.largest_gap = shortest_run, largest_gap

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Token of each word hash, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def coverage(self, tokens: np.ndarray) -> tuple[dict[str, float], float]:
        """The largest share of a template's words covered by one chain of runs in a text.

        Per label for chains with all words in brackets, and for any chain at all.
        """
        known = np.zeros(len(tokens) + 2, bool)
        known[1:-1] = tokens >= 0
        edges = np.flatnonzero(known[1:] != known[:-1])
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        best: dict[str, float] = {}
        largest = 0.0
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < self.shortest_run:
                continue
            for stop, length, state in self.automaton.runs(tokens[start:end].tolist(), self.shortest_run):
                here: dict[int, list[tuple[int, int, int, int]]] = {}
                for template, last in self.automaton.ends[state]:
                    marks = self.marks[template]
                    own = sum(1 << k for k, (a, b) in enumerate(marks) if last - length < a and b <= last)
                    # Chains end at (text position, template position) with so many words and these brackets covered.
                    # A bracket missed so far stays missed, so chains with more of them come first.
                    before = [
                        ((own | seen).bit_count(), covered - max(0, t_end - (last - length)), own | seen)
                        for at, t_end, covered, seen in chains.get(template, [])
                        if t_end < last and start + stop - length - at <= self.largest_gap
                    ]
                    _, covered, seen = max([(own.bit_count(), 0, own), *before])
                    covered += length
                    here.setdefault(template, []).append((start + stop, last, covered, seen))
                    share = min(1.0, covered / self.sizes[template])
                    largest = max(largest, share)
                    if seen.bit_count() == len(marks):
                        best[self.labels[template]] = max(best.get(self.labels[template], 0.0), share)
                for template, ends in here.items():
                    near = [c for c in chains.get(template, []) if start + stop - c[0] <= self.largest_gap]
                    chains[template] = near + ends
        return best, largest


def scanned(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    shortest_run: int = 4,
    largest_gap: int = 30,
    least_coverage: float = 0.7,
) -> DataFrame:
    """Licence phrases and templates found in each text; one row per row of ``documents``.

    ``n_words``; ``n_base``, all places where a phrase's words stand together;
    ``first_word`` and ``last_word``, the smallest and largest such place, null
    without one; ``base_labels`` of the phrases and ``labels`` with those of the
    templates added, sorted and comma-joined, '' if none; ``score``, the largest
    share of a template's words that was found (0 if none).  A null text counts
    as empty.
    """
    scan = documents.sparkSession.sparkContext.broadcast(
        (TemplateScan(templates, shortest_run, largest_gap), [(label, _word_hashes(p)) for label, p in sorted(phrases.items())])
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, phrases = scan.value
        for batch in batches:
            for part in slices(batch):
                data, starts = joined(part["text"])
                w = words(LOWER[data], starts, _WORDS)
                n = part.num_rows
                count, first, last = np.zeros(n, np.int64), np.full(n, 1 << 62), np.full(n, -1)
                base: list[set[str]] = [set() for _ in range(n)]
                for label, phrase in phrases:
                    size = len(w.hashes) - len(phrase) + 1
                    if size <= 0:
                        continue
                    hit = w.owner[:size] == w.owner[len(phrase) - 1 :]
                    for k, h in enumerate(phrase):
                        hit &= w.hashes[k : k + size] == h
                    at = np.flatnonzero(hit)
                    owner = w.owner[at]
                    place = at - w.firsts[owner]
                    count += np.bincount(owner, minlength=n)
                    np.minimum.at(first, owner, place)
                    np.maximum.at(last, owner, place)
                    for i in set(owner.tolist()):
                        base[i].add(label)
                tokens = templates.tokens(w.hashes)
                # Only texts with enough template words in a row can hold a run.
                run = tokens >= 0
                size = max(0, len(run) - templates.shortest_run + 1)
                dense = w.owner[:size] == w.owner[len(run) - size :]
                for k in range(templates.shortest_run):
                    dense &= run[k : k + size]
                found: dict[int, tuple[dict[str, float], float]] = {
                    i: templates.coverage(tokens[w.firsts[i] : w.firsts[i + 1]]) for i in np.unique(w.owner[:size][dense]).tolist()
                }
                own = [{x for x, c in found.get(i, ({}, 0.0))[0].items() if c >= least_coverage} for i in range(n)]
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.array(np.diff(w.firsts)),
                        pa.array(count),
                        pa.array(first, mask=count == 0),
                        pa.array(last, mask=count == 0),
                        pa.array([",".join(sorted(b)) for b in base]),
                        pa.array([",".join(sorted(b | o)) for b, o in zip(base, own, strict=True)]),
                        pa.array([found.get(i, ({}, 0.0))[1] for i in range(n)]),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {schema}")
