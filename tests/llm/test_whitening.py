"""Whitening against numpy's own eigenvectors, on small vectors built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpay.llm.queries import whitened_embeddings
from fleetpay.llm.whitening import covariance, eigenvectors, fit_whitening, is_complete, whiten


@pytest.mark.parametrize(
    "spectrum",
    [np.ones(6), 2.0 ** -np.arange(40), np.r_[1e6, 1e6, np.ones(20)], np.array([0, 0, 5, 5, 0.0]), np.ones(1), np.zeros(3)],
)
def test_eigenvectors_to_double_precision(spectrum):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(spectrum),) * 2))[0]
    a = turn @ np.diag(spectrum) @ turn.T
    values, vectors = eigenvectors((a + a.T) / 2)
    scale = max(spectrum.max(), 1e-300)
    assert np.abs(values - np.sort(spectrum)[::-1]).max() <= 1e-14 * scale
    assert np.abs(a @ vectors - vectors * values).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    drawn = random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) + 3
    drawn[:, 4] = drawn[:, 3]  # one direction has no variance
    return [(i, v.tolist(), "own") for i, v in enumerate(drawn)] + [(7, drawn[7].tolist(), "again")]


def test_whitened_vectors_are_uncorrelated(spark, rows):
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0], ""), (903, [float("nan")] * 5, ""), (904, [float("-inf")] * 5, "")]
    table = spark.createDataFrame(rows + odd, "vec_id int, vector array<double>, whitened string").where(is_complete("vector"))
    assert table.count() == len(rows)
    model = fit_whitening(table, "vector", components=3)
    done = whiten(table, model, "vector", into="white")
    assert model.components.shape == (5, 3) and done.columns == ["vec_id", "vector", "whitened", "white"]
    assert np.abs(covariance(done, "white")[2] - np.eye(3)).max() < 1e-9
    assert fit_whitening(table, "vector").components.shape == (5, 4)
    for few in (table.limit(0), table.where("vec_id = 7")):  # nothing varies
        model = fit_whitening(few, "vector")
        assert model.components.shape[1] == 0 and {len(r.whitened) for r in whiten(few, model, "vector").collect()} <= {0}


def test_report_over_a_table(spark, rows, scratch):
    vectors = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "vec_id long, embedding array<float>")
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 1_000_000
    n, spread = len(x), np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(spread)
    got = whitened_embeddings(spark, scratch).orderBy("vec_id", "component").collect()
    assert len(got) == 4 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    expected = (x - x.mean(axis=0)) @ directions / np.sqrt(np.maximum(values, 1e-300))
    for r in got:
        assert r.deviation == ((n * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, -r.component]), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / np.trace(spread))
    spark.createDataFrame([], vectors.schema).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert whitened_embeddings(spark, f"{scratch}/none").where(F.col("n") > 0).count() == 0
