"""Stages of the corpus pipeline on documents with missing or repeated values."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpus import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t)) for i, t, lang in rows], SCHEMA)


def test_one_row_of_each_group_outlives_deduplication(spark):
    rng = random.Random(4)
    repeated, unnamed, named, other, clash = (sentence(rng, 80) for _ in range(5))
    rows = [(5, repeated), (5, repeated), (None, unnamed), (None, unnamed + " end"), (None, named), (9, named), (3, named), (7, other), (7, clash)]
    docs = table(spark, [(i, t, "xx") for i, t in rows]).repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    found = {(r.doc_id, r.text.removesuffix(" end")) for r in kept.collect()}
    assert found == {(5, repeated), (None, unnamed), (3, named), (7, other), (7, clash)}
    assert kept.count() == len(found)
    whole = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert sorted(r.text for r in whole.collect()) == sorted(r.text for r in kept.collect())


def test_documents_stay_when_no_language_is_known(spark):
    texts = ["one river", "漢字", "Ünder", "é", "12 + 3", " \n", ""]
    docs = table(spark, [(i, t, None) for i, t in enumerate(texts)])
    kept = corpus_pipeline.with_known_language(spark, docs.union(spark.createDataFrame([(9, None, None, "web", 0)], SCHEMA)), "")
    assert sorted((r.doc_id, r.text, r.lang) for r in kept.collect()) == [(i, t, None) for i, t in enumerate(texts[:4])]
