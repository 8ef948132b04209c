"""Vector search against brute force; web archives as an exact round trip."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from featurepulse.llm import top_k_search, warc


@pytest.mark.parametrize("scale", [1.0, 1e5, 1e12])
def test_top_k_equals_brute_force(spark, scale):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, scale) for _ in range(40)]) for i in range(120)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, None), (203, [1.0, None]), (204, [math.nan] * 40), (205, [math.inf]), (206, []), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in good:
        if q % 20 == 0:
            exact = {i: sum(a * b for a, b in zip(good[q], v, strict=False)) for i, v in good.items() if i != q}
            scores = sorted((-max(-(2**63), min(2**63 - 1, s)), i) for i, s in exact.items())
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])}
    got = {tuple(r) for r in top_k_search.nearest(df, F.col("vec_id") % 20 == 0, queries_at_once=3).collect()}
    assert got == expected
    assert top_k_search.nearest(df.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_a_repeated_query_asks_with_a_usable_vector(spark):
    rows = [(0, [None, 1.0]), (0, [-math.inf, 1.0]), (0, [-1e308, 1.0]), (0, [2.0, 1.0]), (0, None), (1, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k_search.nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 3 * 1024**2)]


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    rows = [(3, "http://b.example.com/x?q=1", big), (1, "http://a.example.com/", big), (2, None, "small"), (4, "http://a.example.com/ü b", "small"), (5, "no url\r\n", None), (6, "http://[bad", ""), (9, "http://a.example.com/", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived(pages, str(tmp_path / "w")).collect()}
    expected = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == big and page_id != 1
        expected[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None)
    assert got == expected
    index = warc.CaptureIndex(spark, str(tmp_path / "w" / "index"))
    found = index.captures("http://a.example.com/")
    assert [c["page_id"] for c in found] == [1, 9]
    assert index.record(found[0]).endswith(big.encode()) and not index.record(found[1]).endswith(big.encode())
    assert index.captures("http://missing.example.org/") == []
    assert warc.archived(pages.where("false"), str(tmp_path / "none")).count() == 0


def test_lookups_search_the_directory_for_blocks(spark, tmp_path):
    rows = [(i, f"http://h{i % 7}.example.com/{i % 3}", "x") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    warc.write_index(warc.read_captures(spark, str(tmp_path / "a")), str(tmp_path / "i"), block_lines=2)
    index = warc.CaptureIndex(spark, str(tmp_path / "i"))
    assert len(index.blocks) >= 30 and index.first == sorted(index.first)
    asked = spark.createDataFrame([(rows[5][1],), (rows[8][1],), (rows[5][1],), ("http://none.example.com/",)], "url string")
    assert sorted(r.page_id for r in index.lookup(asked).collect()) == [i for i, url, _ in rows if url in (rows[5][1], rows[8][1])]


def test_url_keys_put_domains_together():
    assert warc.url_key("https://News.Example.com/A?b=C") == "com,example,news)/a?b=C"
    assert warc.url_key("nothing") == "nothing"
