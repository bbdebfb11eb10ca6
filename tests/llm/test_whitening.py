"""Whitening against a full eigenvalue decomposition, on vectors made up for the test."""

import math

import numpy as np
import pytest

from rigsync.llm import whitening

TABLE = "vec_id long, embedding array<float>, label int, n string, component string"


@pytest.mark.parametrize("spectrum", [np.arange(30, 0, -1.0), np.r_[5, 5, 5, 1, 1, 1e-3, np.zeros(4)], np.r_[3.0], np.r_[1, 1 - 1e-13, 0.5, 1e-9],
                                      10.0 ** -np.arange(12)])
def test_eigenvectors_match_a_full_decomposition(spectrum):
    rng = np.random.default_rng(2)
    axes, _ = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))
    a = (axes * spectrum) @ axes.T
    a = (a + a.T) / 2
    values, vectors = whitening.leading_eigenvectors(a, 8)
    want = np.linalg.eigvalsh(a)[::-1][:8]
    want = want[want > 1e-12 * want[0]]
    np.testing.assert_allclose(values[:len(want)], want, rtol=0, atol=1e-13 * want[0] * len(a))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(a @ vectors, vectors * values, atol=1e-13 * want[0] * len(a))


def test_pivots_count_eigenvalues():
    a = np.random.default_rng(1).standard_normal((20, 20))
    a = a + a.T
    _, diagonal, off = whitening.tridiagonal(a)
    for shift in np.linspace(-12, 12, 41):
        assert whitening.count_above(diagonal, off, shift) == (np.linalg.eigvalsh(a) > shift).sum()


def test_whitened_vectors_match_plain_arithmetic(spark):
    rng = np.random.default_rng(7)
    good = (rng.standard_normal((200, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    good += [good[0]] * 60 + [good[1][:5], []]
    odd = [None, [1.0, None], [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows = [(i, v, 1, "own", "own") for i, v in enumerate(good + odd)]
    rows.append(rows[3])
    got = whitening.whiten(spark.createDataFrame(rows, TABLE).repartition(4)).collect()
    whole = [[math.floor(64 * c) + 1000000 for c in v + [0.0] * (20 - len(v))] for v in good]
    fit = [list(x) for x in {tuple(x) for x in whole}]
    n, total = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, total)] for v in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(got) == 16 * (len(good) + 1)
    sign = {}
    for r in got:
        v, k = whole[r["vec_id"]], r["component"] - 1
        assert (r["n"], int(r["deviation"])) == (n, sum((n * x - s) ** 2 for x, s in zip(v, total)))
        want = np.array([(n * x - s) / n for x, s in zip(v, total)]) @ vectors[:, k] / math.sqrt(values[k])
        if k not in sign and abs(want) > 0.1:
            sign[k] = np.sign(want * r["whitened"])
        assert r["whitened"] * sign.get(k, np.sign(want * r["whitened"])) == pytest.approx(want, abs=1e-8)
        assert r["explained"] == pytest.approx(values[k] / covariance.trace(), rel=1e-9)
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "", "")], [(1, [], 0, "", "")], [(1, [2.0, 3.0], 0, "", "")] * 3])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, TABLE)).count() == 0
