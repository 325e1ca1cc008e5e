"""Whitened embeddings against a dense eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rancfg.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def vectors(spark, rows):
    """Rows with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "x", 9) for i, v in rows], SCHEMA)


def expected(rows):
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.sum(axis=0) / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    return len(fit), x, fit.sum(axis=0), values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("dims", [3, 48])
def test_components_match_dense_eigenvectors(spark, dims):
    rng = np.random.default_rng(dims)
    shape = rng.normal(size=(dims, dims)) * np.linspace(1.5, 1, dims)
    rows = [(i, (rng.normal(size=dims) @ shape / 9).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    n, x, sums, values, axes = expected(rows)
    found = whitening.whiten(vectors(spark, rows)).toPandas().set_index(["component", "vec_id"]).sort_index()
    assert len(found) == len(rows) * min(dims, 4) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    for k in range(min(dims, 4)):
        mine = found.loc[k + 1].loc[[i for i, _ in rows]]
        want = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(want @ mine["whitened"].to_numpy())
        assert np.abs(want * sign - mine["whitened"]).max() < 1e-6
        assert np.allclose(mine["explained"], values[k] / values.sum(), rtol=1e-9)
        assert [int(v) for v in mine["deviation"]] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_unsound_vectors_are_left_out(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (None, [0.5, 0.25]), (4, None), (5, []), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0])]
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert sorted({str(r["vec_id"]) for r in found}) == ["1", "2", "None"] and {r["n"] for r in found} == {3}


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_no_variance_gives_no_components(spark, rows):
    assert whitening.whiten(vectors(spark, rows)).count() == 0


def test_distances_beyond_64_bits_are_exact(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 0.5]), (3, [3e8, 1.0])]
    _, x, sums, _, _ = expected(rows)
    want = {i + 1: sum((3 * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)) for i in range(3)}
    assert max(want.values()) > 2**63
    assert {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(vectors(spark, rows)).collect()} == want


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(80, 80)))[0]
    values = np.append([2.0, 1.001, 1.0005, 1.0], np.linspace(0.9999, 0.5, 76))
    found, vectors = whitening.leading_components(lambda q: axes @ (values[:, None] * (axes.T @ q)), 80, 4, block=8)
    assert np.allclose(found, values[:4], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, :4]).sum(axis=0)), 1, atol=1e-9)
