"""Whitening against numpy on small vectors, with odd rows."""

from __future__ import annotations

import math

import numpy as np

from tillsight.llm import jobs
from tillsight.llm.whitening import whiten


def stored(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def test_whitened_rows_equal_those_of_numpy(spark, scratch):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(3000, 40)) @ rng.normal(size=(40, 40)) * 0.1 + rng.normal(size=40)).astype(np.float32)
    vectors[7] = vectors[6]
    rows = [(i // 2, v.tolist()) for i, v in enumerate(vectors)]  # every id twice
    bad = [(90_001, None), (90_002, []), (90_003, [1.0] * 39 + [None]), (90_004, [math.nan] * 40), (90_005, [math.inf] * 40), (90_006, [1.0] * 3)]
    got = jobs.whitened_embeddings(spark, stored(spark, scratch, rows + bad)).toPandas()
    assert len(got) == 3000 * 32 and set(got["component"]) == set(range(1, 33)) and set(got["n"]) == {3000}

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    deviation = ((3000 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 3000)
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions[:, :32] / np.sqrt(values[:32])
    key = lambda ids, deviations: sorted(zip(ids, deviations))
    first = got[got["component"] == 1]
    assert key(first["vec_id"], first["deviation"]) == key([i for i, _ in rows], deviation)
    for component in (1, 2, 17, 32):
        part = got[got["component"] == component].sort_values(["vec_id", "deviation"], kind="stable")
        order = np.lexsort((deviation, [i for i, _ in rows]))
        expected = want[order, component - 1]
        sign = np.sign(part["whitened"].to_numpy() @ expected)
        assert np.allclose(part["whitened"], sign * expected, atol=1e-8)
        assert np.allclose(part["explained"], values[component - 1] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_few_rows_and_directions_without_variance(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, "whitened int, _index int, embedding array<double>")
    assert whiten(frame([])) is None and whiten(frame([(1, 1, [0.5, 2.0])] * 3)) is None
    found = whiten(frame([(1, 5, [0.0, 3.0]), (2, 6, [1.0, 3.0])]))
    assert len(found.explained) == 1 and found.explained[0] == 1 and found.identity_error < 1e-12
    assert sorted(abs(r.whitened[0]) for r in found.rows.collect()) == [1, 1]
    empty = jobs.whitened_embeddings(spark, stored(spark, scratch, []))
    assert empty.count() == 0 and empty.columns[:2] == ["vec_id", "component"]
