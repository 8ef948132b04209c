"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featurepulse.llm import ngram_join, repeated_passages
from featurepulse.llm.components import connected_components
from tests.llm.corpus import by_id, documents, odd_texts


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset([tuple(words[i : i + 5]) for i in range(len(words) - 4)] if len(words) >= 5 else [tuple(words)] if words else [])


@pytest.mark.parametrize("cell", [ngram_join.CELL, 3000])
def test_links_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(ngram_join, "CELL", cell)
    docs = documents(spark, odd_texts())
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root, links = {d: d for d in sets}, Counter()

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = by_id(ngram_join.linked_documents(docs))
    assert {d: (r["n_shingles"], r["component_id"], r["n_links"]) for d, r in got.items()} == {d: (len(s), find(d), links[d]) for d, s in sets.items()}
    assert sum(links.values()) > 40


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


@pytest.mark.parametrize(("bucket", "held"), [(repeated_passages.BUCKET_WINDOWS, repeated_passages.HELD_WINDOWS), (500, 200), (500, 1)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, bucket, held):
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", bucket)
    monkeypatch.setattr(repeated_passages, "HELD_WINDOWS", held)
    docs = documents(spark, odd_texts(2))
    docs = docs.unionByName(docs.where("doc_id = 49"))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(text)))
        expected.append((doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert any(0 < e[2] < e[1] for e in expected)


def test_a_bucket_gets_one_of_many_equal_windows():
    def sent(copies: int) -> int:
        text = "".join(chr(97 + i * i % 23) for i in range(300))
        runs = pa.array([[5 << 7 | 9]] * copies, pa.list_(pa.int64()))
        batch = pa.record_batch([pa.array(range(copies), pa.int64()), pa.array([text] * copies), runs], ["text_key", "text", "runs"])
        (packed,) = repeated_passages._suffixes(200, np.zeros(0, np.uint64))([batch])
        return sum(len(k) // 8 for k in packed["keys"].to_pylist())

    assert sent(1) == sent(400) == 10


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert ngram_join.linked_documents(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
