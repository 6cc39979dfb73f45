"""Whitened vectors against numpy's eigenvectors, with made-up vectors."""

import numpy as np
import pytest

from seasonscope.llm import whitening


def spectrum(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [9.0, 4, 1, 0.5], [5.0, 5, 5 - 1e-9, 3, 1, 1], [7.0] * 5, [3.0, 2, 0, 0], [2.0], [0.0, 0], list(np.linspace(1, 900, 40))])
def test_leading_components_are_eigenvectors(values):
    matrix = spectrum(np.array(values))
    expected = sorted((v for v in values if v), reverse=True)[:16]
    found, vectors = whitening.leading_components(matrix, 16)
    assert np.allclose(found, expected, rtol=1e-11)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-11 * max(values))


def test_counts_hold_without_a_usable_diagonal():
    matrix = np.array([[0.0, 2, 0], [2, 0, 1], [0, 1, 0]])
    values = np.linalg.eigvalsh(matrix)
    assert [whitening.count_above(matrix, s) for s in (-3, -1, 0.5, 3)] == [(values > s).sum() for s in (-3, -1, 0.5, 3)]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=6) * [5, 4, 3, 2, 1, 0.5]).tolist() for i in range(200)}
    vectors |= {i: vectors[7] for i in range(200, 230)}  # copies count once in the fit
    vectors |= {300: None, 301: [1.0, None], 302: [float("nan")] * 6, 303: [], 304: [2.0]}
    rows = [(i, v, 1) for i, v in [*vectors.items(), (5, vectors[5])]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(whitening.whole_vectors(df), k=4).orderBy("vec_id", "component").collect()
    whole = {i: np.floor(64 * np.pad(v, (0, 6 - len(v)))).astype(int) + 1_000_000
             for i, v in vectors.items() if i not in (300, 301, 302)}
    fit = np.array(sorted({tuple(x) for x in whole.values()}))
    n, mean = len(fit), fit.mean(0)
    values, components = np.linalg.eigh(np.cov(fit.T - mean[:, None], bias=True))
    values, components = values[::-1], components[:, ::-1]
    assert len(found) == 4 * (len(whole) + 1)
    for r in found:
        x = whole[r.vec_id]
        at = r.component - 1
        assert (r.n, r.deviation) == (n, int(((n * x - fit.sum(0))**2).sum()))
        assert abs(abs(r.whitened) - abs((x - mean) @ components[:, at] / values[at]**0.5)) < 1e-9
        assert abs(r.explained - values[at] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    same = whitening.whole_vectors(df.where("vec_id = 7 OR vec_id BETWEEN 200 AND 229"))
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(whitening.whole_vectors(df.limit(0))).count() == 0


def test_deviations_beyond_a_long_are_null():
    assert whitening._deviations(np.array([[2**31, 0], [2**33, 1]])) == [2**62, None]
