"""Stages of the preparation pipeline on tables with missing labels."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture()
def documents(spark, scratch):
    """Stores (id, text) rows without a language as the documents of a location; returns both."""

    def store(rows):
        spark.createDataFrame([(i, t, None, len(t or "")) for i, t in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        return spark.read.parquet(f"{scratch}/documents.parquet"), scratch

    return store


def test_without_labels_only_texts_without_a_letter_go(spark, documents):
    docs, location = documents([(1, "A clean document."), (2, "Чистый текст"), (3, None), (4, "12 + 3 = 15"), (None, "été")])
    kept = corpus_pipeline.known_language(spark, docs, location)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"A clean document.", "Чистый текст", "été"}


def test_a_benchmark_passage_removes_its_own_row_only(spark, documents):
    passage = "the quick brown fox jumps over the lazy dog near the old river bank"
    docs, location = documents([(None, f"Here {passage} again."), (None, "A clean text without an id."), (7, passage), (7, "A clean text."), (8, None)])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{location}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, location)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "A clean text without an id."), (7, "A clean text."), (8, None)}


def test_one_row_of_each_group_stays(spark, documents):
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(40)) for word in ("rain", "stone", "lamp", "road"))
    docs, location = documents([(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (5, c), (6, c), (6, d)])
    kept = corpus_pipeline.one_of_each_group(spark, docs, location)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 5), (d, 6)])
