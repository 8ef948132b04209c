"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from featurepulse.llm.collocations import collocations


def made_up_texts(seed: int = 2) -> list[tuple[str | None, str | None]]:
    """Phrases that repeat within odd texts: long runs, equal scores, blanks, rare words and piece ends."""
    rng = random.Random(seed)
    fixed = ["Strong tea", "new york city hall", "the new york", "ü ö ü", "a a a a a a", "of the", "the end", "red\x00 fox runs"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.5 else rng.choice("the of a b c d e f g".split()) + rng.choice(["", ".", "\n", "\t", ", "]) for _ in range(30)]
        rows.append((" ".join(parts), rng.choice(["en", "en", "de", None, "und"])))
    return [*rows, *rows[:20], (None, "en"), ("", "fr"), (" .,\n", None), ("once upon", "it"), ("the of " * 4000, "de")]


def counted_by_hand(rows, most: int, least: int) -> list[tuple]:
    out, by_lang = [], defaultdict(Counter)
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            by_lang[lang or "und"].update(words[i : i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in by_lang.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q[i:j] for q, c in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and c >= f[q[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, r[2].decode(), -r[1], r[3], r[4], n, -r[0]) for i, r in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("most, least, first_step", [(2000, 20, 64), (5, 20, 2), (12, 3, 8)])
def test_phrases_match_a_full_count(spark, most, least, first_step):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, lang, 1, 2) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, words int, f int").repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, most, least, first_step).collect())
    assert got == counted_by_hand(rows, most, least)


def test_no_documents_give_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations(docs).isEmpty()
