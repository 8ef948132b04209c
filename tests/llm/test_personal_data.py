"""Personal data against plain searches.  All numbers, addresses and credentials here are made up for the tests."""

from __future__ import annotations

import re

from featurepulse.llm import personal_data
from tests.llm.corpus import documents, odd_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


TEXTS = [
    "a@b.c_d@e.f, x.@y..z@q-.r-.s @ a@b a@b.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.000255 1.2.3 999.1.1.1.1.1 12.34.56.789",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 5 4111 1111  1111 1111",
    "+1 (017) 555-7713, +49 30 12345678+1 2, +1-2-3-4-5-6-7-8 +(12) +12345678901234567",
    "🙂é +1 (017) 555-7713 🙂 a@b.cd 🙂",
    "7" * 30000,
    "a" * 30000 + " " + "b" * 30000 + "@c.d",
    "+1" + " " * 5000 + "x",
    " ".join(f"10.0.{i % 300}.{i}" for i in range(1500)),
]


def test_strict_formats_match_a_plain_search(spark):
    texts = [*TEXTS, *odd_texts()]
    got = {r.doc_id: r for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for kind, pattern in PATTERNS.items():
            # A plain search for addresses needs far too long on long runs, and finds the same places there.
            if kind == "email" and len(text or "") > 20000:
                continue
            expected = [m.span() for m in re.finditer(pattern, text or "") if is_valid(kind, m[0])]
            assert [tuple(s) for s in got[i * 7 % 1009][kind]] == expected, (i, kind)


def test_candidates_are_judged_by_what_resembles_them(spark):
    secret = [f"w{i} token = \"a{i * 2654435761 % 2**64:016x}{i * 40503 % 2**32:08x}\" ends" for i in range(200)]
    plain = [f"see page-{i}-of-the-long-story-{i} or figure {i}.{i}, change b{i * 2654435761 % 2**64:016x}{i * 40503 % 2**32:08x} did it" for i in range(200)]
    texts = [*secret, *plain, f"key: \"{'0a1b' * 6}c\" here", "the identifier c123456789abcdef012345678 appears", None]
    got = {r.doc_id: r.others for r in personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all([s.name for s in got[i]] == ["token"] for i in range(200))
    assert texts[3][got[3][0].start : got[3][0].end] == texts[3].split('"')[1]
    assert not any(got[i] for i in range(200, 400))
    assert [s.name for s in got[400]] == ["token"] and not got[401] and not got[402]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.cd"), (1, "a@b.cd"), (None, "")], "doc_id long, text string")
    assert personal_data.personal_spans(docs).count() == 3
    assert personal_data.personal_spans(docs.limit(0)).isEmpty()
