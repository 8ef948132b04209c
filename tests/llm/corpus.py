"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, score double, links long"
WORDS = ["stone", "river", "the", "of", "Ünder", "cloud", "a", "green", "walks", "night", "and", "sharp", "coin", "reads", "漢字"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Nulls, blanks, repeated and nearly repeated texts, periodic ones and one long one."""
    rng = random.Random(seed)
    base = [sentence(rng, n) for n in (4, 5, 6, 30, 80, 120, 200)]
    near = []
    for text in base[3:]:
        for _ in range(6):
            words = text.split()
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    shared = sentence(rng, 60)
    passages = [sentence(rng, 20) + "\n" + shared + " " + sentence(rng, rng.randrange(5, 40)) for _ in range(5)]
    odd = [None, None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b c d e", "das " * 400, "x" * 700, "é" * 260, "\x00 \x1c ▁ <|endoftext|> 🙂"]
    return [*base, *base[4:], *near, *passages, *odd, sentence(rng, 5000)]


def documents(spark, texts: list[str | None]):
    """One row per text, with extra columns whose names operators use themselves."""
    rows = [(i * 7 % 1009, t, None if i % 5 == 0 else "xx", 9.0, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found
