"""Whitened vectors against a direct computation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mealgrid.llm import whitening
from mealgrid.llm.whitening import fixed_point, whiten

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, "clashing name") for i, v in rows], SCHEMA).withColumn("embedding", fixed_point(F.col("embedding")))


def test_matches_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # several blocks in several rows and columns
    monkeypatch.setattr(whitening, "SUMMED", 2)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    rows = [*enumerate(vectors), *((1000 + i, vectors[0]) for i in range(60)), (None, vectors[1])]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [1.0]), (2005, []), (2006, [3e38] * 6)]
    got = whiten(_frame(spark, rows + odd), components=4).collect()
    assert sorted((r.vec_id is None, r.vec_id) for r in got) == sorted((i is None, i) for i, _ in rows)

    x = {i: np.floor(np.array(v, float) * 64).astype(np.int64) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    signs = None
    for r in sorted(got, key=lambda r: r.vec_id or 0):
        expected = (x[r.vec_id] - sums / n) @ axes[:, :4] / np.sqrt(variance[:4])
        signs = np.sign(expected * r.whitened) if signs is None else signs
        np.testing.assert_allclose(np.array(r.whitened) * signs, expected, atol=1e-9)
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        np.testing.assert_allclose(r.explained, variance[:4] / variance.sum())
        assert r.identity_error < 1e-9


def test_vectors_without_variance_have_no_coordinates(spark):
    assert whiten(_frame(spark, [])).collect() == []
    same = whiten(_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 2
    line = whiten(_frame(spark, [(i, [float(i), 2.0 * i]) for i in range(5)])).collect()
    assert {len(r.whitened) for r in line} == {1}


def test_a_deviation_beyond_a_long_is_null(spark):
    got = {r.vec_id: r.deviation for r in whiten(_frame(spark, [(1, [0.0]), (2, [1.0]), (3, [1e12])])).collect()}
    assert got == {1: None, 2: None, 3: None}
