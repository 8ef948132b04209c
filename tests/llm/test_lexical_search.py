"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from featurepulse.llm import lexical_search
from tests.llm.corpus import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scored_by_hand(docs: dict[int, str | None], items: list[tuple], k: int) -> list[tuple]:
    counts = {d: Counter(t) for d, text in docs.items() if (t := terms_of(text))}
    n, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, postings, per_pass", [(1 << 25, 64, 2000), (2000, 3, 4)])
def test_ranking_matches_a_full_scan(spark, monkeypatch, cells, postings, per_pass):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", per_pass)
    texts = [*odd_texts(), *odd_texts(2), *odd_texts(3)]
    rng = random.Random(4)
    items = [(i, " ".join(rng.sample(t.split(), min(12, len(t.split()))))) for i, t in enumerate(texts[:20]) if t]
    items += [items[0], (50, "nowhere"), (51, "!?"), (52, ""), (53, "A B the")]
    docs = documents(spark, texts).repartition(3)
    table = spark.createDataFrame([*items, (54, None)], "item_id long, text string")
    got = sorted(tuple(r) for r in lexical_search.ranked_documents(docs, table, 5).collect())
    assert got == scored_by_hand({i * 7 % 1009: t for i, t in enumerate(texts)}, items, 5)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "red fox"), (1, "red"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox")], "item_id long, text string")
    assert [r.doc_id for r in lexical_search.ranked_documents(docs, items).collect()] == [1]
    assert lexical_search.ranked_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.ranked_documents(docs, items.limit(0)).isEmpty()
