"""Classifiers, rules, tokenizing, packing and licence scans on small corpora."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featurepulse.llm import language_id, license_scan, packing, piece_tokenizer, quality_classifier, quality_rules
from featurepulse.llm.queries import ids_crc32, packed_documents, tokenizer_file
from featurepulse.sources.tables import read_table
from tests.llm.corpus import by_id, documents, odd_texts

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def sample(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    got = language_id.with_predicted_language(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got) > 100


def test_texts_of_a_group_are_bundled_together():
    texts = pa.array(["One two, three.", None, "два три", "one 2 two", "", "三个字母"])
    group = np.array([0, 1, 1, 0, 1, 1])
    single = language_id.bundled(texts)
    assert (language_id.bundled(texts, group, 2) == np.stack([single[group == k].sum(axis=0) for k in (0, 1)])).all()


def test_language_of_odd_texts(spark, odd):
    got = by_id(language_id.with_predicted_language(odd))
    for r in odd.collect():
        row = got[r.doc_id]
        assert row["lang_pred"] == ("xx" if r.text and any(c.isalpha() for c in r.text) else "und")
        assert 0 <= row["score"] <= 1
    unlearned = language_id.with_predicted_language(odd.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang"))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}
    assert language_id.with_predicted_language(odd.where("false")).count() == 0


def test_quality_of_held_out_documents(spark, sample):
    labels = read_table(spark, sample, "labels")
    got = quality_classifier.classified(read_table(spark, sample, "documents"), labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in got) >= 0.95 * len(got) > 40


def test_quality_scores_of_odd_texts(spark, odd):
    labels = spark.createDataFrame([(7, 1), (14, 0), (None, 1), (21, None)], "doc_id long, quality int")
    got = by_id(quality_classifier.classified(odd, labels))
    assert len(got) == odd.count() and all(0 <= r["score"] <= 1 for r in got.values())
    unlabelled = quality_classifier.classified(odd, labels.where("false"))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_text_counts_equal_brute_force(odd):
    got = by_id(quality_rules.judged(odd))
    for r in odd.collect():
        text = r.text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated]
        row = got[r.doc_id]
        assert [row[c] for c in quality_rules.COUNTS] == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_votes_are_weighed_without_labels():
    rng = random.Random(3)
    patterns, truth = Counter(), {}
    for _ in range(5000):
        good = rng.random() < 0.85
        votes = tuple(0 if rng.random() < (0.001 if good else 0.6) else -1 for _ in range(5))
        patterns[votes] += 1
        truth.setdefault(votes, Counter())[good] += 1
    good, habits = quality_rules.estimate(sorted(patterns.items()))
    assert good == pytest.approx(0.85, abs=0.03)
    right = sum(t[quality_rules.posterior_odds(v, good, habits) > 0] for v, t in truth.items())
    assert right > 0.97 * 5000


def test_pieces_are_those_of_the_model_and_round_trip(spark, odd, sample):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for docs in (odd, read_table(spark, sample, "documents")):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        rows = piece_tokenizer.encoded(docs, path).collect()
        assert len(rows) == docs.count() and all(r.round_trip for r in rows)
        # The model itself can't tell a literal blank mark from a blank.
        assert not [r.doc_id for r in rows if piece_tokenizer.BLANK not in texts[r.doc_id] and r.pieces != model.encode(texts[r.doc_id])]


def test_packing_keeps_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.packed(odd.repartition(3), path, size=256, open_windows=4).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for r in odd.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        at = 0
        for p in sorted(pieces[r.doc_id], key=lambda p: p.start):
            part = ids[at : at + p.length]
            assert (p.start, p.doc_tokens, p.ids) == (at, len(ids), part)
            assert ids_crc32(pa.array([[7], p.ids], pa.list_(pa.int32()))[1:]).to_pylist() == [zlib.crc32(struct.pack(f"<{len(part)}I", *part))]
            at += p.length
        assert at == len(ids)
    for s in sequences.values():
        offset = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == offset
            offset += p.length
        assert offset <= 256
    assert len(sequences) == -(-sum(r.length for r in rows) // 256)
    assert packing.packed(odd.where("false"), path).count() == 0


def test_packed_documents_have_digests_for_ids(spark, sample):
    rows = packed_documents(spark, sample)
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert rows.where("ids_crc32 IS NULL").count() == 0 < rows.count()


def test_licence_notices(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in it, the Software, without restriction"
    )
    texts = ["All rights reserved. ALL-RIGHTS/RESERVED", "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.", "x " * 50 + mit, "the of and is " * 50, None, "", "general public\nlicense"]
    got = by_id(license_scan.scanned(documents(spark, texts)))
    rows = [tuple(got[i * 7][c] for c in ("n_base", "first_word", "last_word", "base_labels", "labels")) for i in range(len(texts))]
    assert rows == [
        (2, 0, 3, "reserved", "reserved"),
        (1, 2, 2, "cc-by", "cc-by,cc-by-nc"),
        (1, 7, 7, "gpl", "gpl,gpl-3.0"),
        (0, None, None, "", "mit"),
        (0, None, None, "", ""),
        (0, None, None, "", ""),
        (0, None, None, "", ""),
        (1, 0, 0, "gpl", "gpl"),
    ]


def test_similar_licences_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
        gnu.format("General Public License", 2): "gpl,gpl-2.0",
        gnu.format("General Public License", 3): "gpl,gpl-3.0",
        gnu.format("Lesser General Public License", 2.1): "gpl,lgpl-2.1",
        gnu.format("Affero General Public License", 3): "agpl-3.0,gpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "CC0 1.0 Universal": "cc0-1.0",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
        "Secondary License means either the GNU General Public License, Version 2.0, or the GNU Lesser General Public License, Version 2.1": "gpl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at": "epl-2.0",
    }
    got = by_id(license_scan.scanned(documents(spark, list(expected))))
    assert [got[i * 7]["labels"] for i in range(len(expected))] == list(expected.values())


def test_automaton_finds_longest_runs():
    rng = random.Random(5)
    sequences = [[rng.randrange(3) for _ in range(25)] for _ in range(4)]
    automaton = license_scan.SuffixAutomaton(sequences)
    text = [rng.randrange(3) for _ in range(300)]
    inside = {tuple(s[i:j]) for s in sequences for i in range(25) for j in range(i + 1, 26)}
    longest = [max(n for n in range(26) if n <= e and (n == 0 or tuple(text[e - n : e]) in inside)) for e in range(len(text) + 1)]
    expected = [(e, longest[e]) for e in range(1, len(text) + 1) if longest[e] >= 4 and (e == len(text) or longest[e + 1] <= longest[e])]
    assert [(end, n) for end, n, _ in automaton.runs(text, 4)] == expected
