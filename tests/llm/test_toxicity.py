"""Ordinal severity: held-out grades, order of thresholds, odd rows."""

from __future__ import annotations

import random

import numpy as np

from tillsight.llm.toxicity import grade_severity, train_severity_model

# Made-up words stand for mild, strong and extreme insults.
INSULTS = {1: ["mildo", "mildish"], 2: ["strongar", "strongest"], 3: ["extremoso", "extremum"]}


def text(rng, grade):
    words = [f"w{min(int(rng.paretovariate(0.6)), 5000)}" for _ in range(rng.randint(20, 200))]
    if grade:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[grade]).title() + "!")
    return " ".join(words)


def test_held_out_grades(spark):
    rng = random.Random(1)
    rows = [(g, text(rng, g), 9.0) for g in range(4) for _ in range(300)]
    docs = spark.createDataFrame(rows, "grade int, text string, severity double")
    model = train_severity_model(docs)
    assert (np.diff(model.thresholds) > 0).all()
    fresh = [(g, text(rng, g)) for g in range(4) for _ in range(100)]
    got = grade_severity(spark.createDataFrame(fresh, "grade int, text string"), model).collect()
    assert np.mean([r.grade == r.severity_grade for r in got]) > 0.95
    means = [np.mean([r.severity for r in got if r.grade == g]) for g in range(4)]
    assert means == sorted(means) and all(abs(m - g) < 0.4 for g, m in enumerate(means))
    odd = [(None, None), (1, ""), (2, "?!"), (3, "w1 w2 " * 100_000), (3, "w1 w2 " * 100_000)]
    graded = grade_severity(spark.createDataFrame(odd, "doc_id int, text string"), model).collect()
    assert [r.severity_grade for r in graded] == [0] * 5 and [r.severity for r in graded[:3]] == [0] * 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a b", 0), ("c", None), (None, 1)], "text string, grade int")
    assert train_severity_model(docs) is None
    assert [r.severity for r in grade_severity(docs, None).collect()] == [None] * 3
