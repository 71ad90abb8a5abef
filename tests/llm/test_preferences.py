"""Preference scores: held-out documents, the cut, odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tillsight.llm import jobs
from tillsight.llm.preferences import drawn_pairs, fit, quantile_cut, score_by_preference, train_preference_model


def text(rng, good):
    """Made-up prose, or the same shouted with odd marks."""
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(3, 120))]
    prose = " ".join(words).capitalize() + "."
    return prose if good else rng.choice([prose.upper() + "!!", prose.replace(" ", " | "), " ".join(w for w in words[:9] for _ in range(6))])


def test_pairs_put_the_better_first_and_weights_follow_them():
    grades = np.array([0, 2, 1, 1])
    better, worse = drawn_pairs(grades, 50)
    assert (grades[better] > grades[worse]).all() and len(better) > 100
    vectors = np.array([[0, 1, 5], [2, 0, 5], [1, 1, 5], [1, 0, 5]], float)
    scores = vectors @ fit(vectors, better, worse).weights
    assert scores.argmax() == 1 and scores.argmin() == 0


def test_held_out_documents_of_a_location(spark, scratch):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 5 > 0), int(i % 5 > 0)) for i in range(1500)]
    odd = [(9001, None), (9002, ""), (9003, "?!"), (9004, "a"), (9005, "word " * 100_000), (None, "A text without an id.")]
    spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, q) for i, _, q in rows] + [(9001, 1), (9004, None), (None, 1), (77_777, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in jobs.document_preferences(spark, scratch).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items() if i is not None)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    unseen = [found[i].predicted == q for i, _, q in rows if found[i].held_out]
    assert np.mean(unseen) > 0.97
    assert [found[i].score for i in (9001, 9002, 9003)] == [0, 0, 0]


def test_the_cut_leaves_the_share_below_it(spark):
    scores = spark.createDataFrame([(float(i if i < 300 else i + 1000),) for i in range(1000)] + [(None,)], "preference double")
    assert 300 <= quantile_cut(scores, 0.3) <= 1300
    assert quantile_cut(scores.where("preference < 0"), 0.3) is None


@pytest.mark.parametrize("rows", [[], [("a b", 1)], [("a b", None), (None, 0), ("c", 1)]])
def test_nothing_to_learn_from(spark, rows):
    graded = spark.createDataFrame(rows, "text string, grade int")
    assert train_preference_model(graded) is None
    clashing = spark.createDataFrame([("a", 7)], "text string, preference int")
    assert [r.preference for r in score_by_preference(clashing, None).collect()] == [None]
