"""Whitening against NumPy, and the refinement of eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartwise.llm import queries, whitening


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_vectors(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [(r.vec_id, [float(c) for c in r.embedding]) for r in
            spark.read.parquet(f"{root}/embeddings.parquet").collect()
            if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    found = queries.whitened_embeddings(spark, root).toPandas()
    assert len(found) == 8 * n and set(found.n) == {n}
    deviation = dict(zip((key for key, _ in rows), ((n * x - total) ** 2).sum(axis=1)))
    assert all(deviation[key] == d for key, d in zip(found.vec_id, found.deviation))
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    order = {key: i for i, (key, _) in enumerate(rows)}
    for component, own in found.groupby("component"):
        wanted = want[[order[key] for key in own.vec_id], component - 1]
        side = np.sign(wanted[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened * side, wanted, atol=1e-8)
        assert np.allclose(own.explained, values[component - 1] / values.sum(), rtol=1e-9)


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(1)
    vectors = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(3):
        vectors = whitening._orthonormal(vectors)
    values = np.sort(np.append([5, 5 + 1e-9, 5 + 3e-12, 2, 2, 2], rng.random(24)))[::-1]
    found, axes = whitening.eigenvectors((vectors * values) @ vectors.T)
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(axes.T @ axes - np.eye(30)).max() < 1e-17
    single = [i for i in range(30) if values[i] != 2]
    turns = np.abs((axes * vectors).sum(axis=0))[single]
    assert np.abs(turns - 1).max() < 1e-12


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, n int"
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [3.0, 2.0], 0), (4, None, 0), (5, [], 0),
            (6, [1.0, None], 0), (7, [float("nan"), 1.0], 0), (8, [float("inf"), 1.0], 0),
            (9, [1.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, schema)).orderBy("vec_id", "component")
    found = found.select("vec_id", "component", "n", "deviation", "whitened", "explained").collect()
    assert [r[:4] for r in found] == [(None, c, 3, (4 * 1024) ** 2) for c in (1, 2)] + [
        (1, c, 3, (2 * 1024) ** 2) for c in (1, 1, 2, 2)]
    assert [r.explained for r in found if r.component == 1] == [1.0] * 3
    assert [r.whitened is None for r in found] == [r.component == 2 for r in found]
    same = whitening.whiten(spark.createDataFrame(rows[:2], schema)).collect()
    assert len(same) == 4 and {(r.whitened, r.explained, r.identity_error) for r in same} == {
        (None, None, None)}
    assert whitening.whiten(spark.createDataFrame(rows[3:5], schema)).collect() == []
