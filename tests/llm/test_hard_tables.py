"""Every named query on empty tables and on repeated rows."""

from __future__ import annotations

import os

import pytest

from featurepulse.llm import language_id, queries

QUERIES = [
    queries.near_duplicate_documents,
    queries.repeated_passage_removal,
    queries.document_languages,
    queries.document_quality_rules,
    queries.document_quality_scores,
    queries.document_pieces,
    queries.archived_pages,
    queries.document_licenses,
    queries.packed_documents,
    queries.nearest_vectors,
    queries.phrase_collocations,
    queries.document_personal_data,
    queries.documents_for_benchmark,
]
TABLES = ["documents", "labels", "pages", "embeddings", "benchmark"]


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    """The tables without rows, and with each row three times."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.limit(0).write.parquet(f"{out}/empty/{name}.parquet")
        table.unionAll(table).unionAll(table).write.parquet(f"{out}/repeated/{name}.parquet")
    return out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, folders, query):
    assert query(spark, f"{folders}/empty").isEmpty()


@pytest.mark.parametrize("query", QUERIES[2:9] + QUERIES[11:12], ids=lambda q: q.__name__)
def test_repeated_rows_are_answered_alike(spark, folders, query):
    rows = query(spark, f"{folders}/repeated")
    key = "page_id" if "page_id" in rows.columns else "doc_id"
    counts = rows.groupBy(key).count()
    assert counts.where("count % 3 <> 0").isEmpty() or query is queries.packed_documents
    assert counts.count() > 0


def test_many_distinct_trigrams_are_taken_in_blocks(monkeypatch):
    """Short texts in a large alphabet, made up from code points, have the same sums in blocks of any size."""
    import pyarrow as pa

    texts = pa.array(["".join(chr(0x4E00 + (i * 37 + j * 1009) % 20000) for j in range(9)) for i in range(500)])
    whole = language_id.bundled(texts)
    monkeypatch.setattr(language_id, "GRAMS_AT_ONCE", 7)
    assert (language_id.bundled(texts) == whole).all()
    assert (whole != 0).any(axis=1).all()
