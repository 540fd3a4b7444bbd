"""Spectra and whitened components against dense linear algebra on the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from apportion.llm import spectrum
from apportion.llm.spectrum import Spectrum, secular_roots
from apportion.llm.whitening import Whitening


def _matrices():
    rng = np.random.default_rng(4)
    return {"plain": rng.normal(size=(300, 12)) * np.arange(1, 13), "small numbers": rng.integers(-2, 3, (200, 5)).astype(float),
            "few directions": np.repeat(rng.normal(size=(3, 8)), 9, 0), "equal": np.ones((20, 4)), "one row": np.ones((1, 3)),
            "corners": np.eye(6)[rng.integers(0, 6, 90)], "one column": rng.normal(size=(40, 1)),
            "far apart": np.concatenate([rng.normal(size=(30, 7)) * 1e-8, rng.normal(size=(30, 7)) * 1e6])}


@pytest.mark.parametrize("block", [1, 5, 4096])
@pytest.mark.parametrize("kind", _matrices())
def test_updates_and_merges_give_the_scatter_matrix(kind, block, monkeypatch):
    monkeypatch.setattr(spectrum, "BLOCK", block)
    rows = _matrices()[kind]
    whole = Spectrum(rows.shape[1])
    for share in np.array_split(rows, 3):
        part = Spectrum(rows.shape[1])
        part.add(share)
        whole.merge(Spectrum.from_bytes(part.to_bytes(), rows.shape[1]))
    centred = rows - rows.mean(axis=0)
    want = centred.T @ centred
    assert whole.n == len(rows) and np.allclose(whole.mean, rows.mean(axis=0))
    assert np.abs((whole.vectors * whole.values) @ whole.vectors.T - want).max() <= 1e-12 * max(1, np.abs(want).max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(rows.shape[1]), atol=1e-12)


def test_roots_lie_between_the_poles():
    rng = np.random.default_rng(5)
    for k in (1, 2, 9, 40):
        poles, weights = np.cumsum(rng.exponential(size=k) ** 6 + 1e-9), rng.exponential(size=k) ** 4 + 1e-12
        roots = poles - np.diag(secular_roots(poles, weights))
        z = np.sqrt(weights)
        assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z)), rtol=1e-10, atol=1e-12 * poles[-1])


def _expected(vectors):
    x = np.array([np.floor(256 * np.array(v, float)) for v in vectors])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(fit))
    values, basis = values[::-1], basis[:, ::-1]
    return x, fit, values, basis


def test_components_of_a_table(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(400, 6)) * [3, 2.5, 2, 1.5, 1, .5]).round(2).tolist()
    rows = [(k, v, 1) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0], 1) for k in range(200)] + [(None, vectors[1], 1)]
    unusable = [(-1, None, 1), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (-3, [float("nan")] * 6, 1), (-4, [float("inf")] + [0.0] * 5, 1)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, n int").repartition(20)
    got = Whitening(table).apply(table).collect()
    x, fit, values, basis = _expected([r[1] for r in rows])
    assert len(got) == 4 * len(rows)
    by = {(r.vec_id, r.component): r for r in got}
    n, sums = len(fit), fit.sum(axis=0)
    for c in range(4):
        want = (x - sums / n) @ basis[:, c] / np.sqrt(values[c])
        found = np.array([by[r[0], c + 1].whitened for r in rows])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-9
    for (vec_id, _, _), row in zip(rows, x):
        r = by[vec_id, 1]
        assert (r.n, r.deviation) == (n, sum(int(n * v - s) ** 2 for v, s in zip(row, sums)))
        assert r.explained == pytest.approx(values[0] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_vectors_without_variance_or_of_odd_lengths(spark):
    table = lambda vectors: spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    for nothing in ([], [None], [[]]):
        assert Whitening(table(nothing)).apply(table(nothing)).count() == 0
    same = table([[0.0, 0.0]] * 3)
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained) for r in Whitening(same).apply(same).collect()} == {
        (1, 1, 0, None, None), (2, 1, 0, None, None)}
    mixed = table([[1.0], [0.0, 1.0], [1.0, 0.0], [3e38, -1.0]])
    rows = Whitening(mixed).apply(mixed).collect()
    assert len(rows) == 8 and rows[0].n == 3
    assert {r.vec_id: r.deviation for r in rows}[3] is None
