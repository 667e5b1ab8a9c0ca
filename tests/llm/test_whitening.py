"""Whitening against a plain covariance matrix of fractions."""

import random
from fractions import Fraction
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from feedvet.llm import whitening
from tests.llm.helpers import vectors_table


def plain(vectors, scale):
    """Rows, sums and covariances of each different vector once, in fractions."""
    rows = sorted({tuple(floor(scale * c) for c in v) for v in vectors})
    n, sums = len(rows), [sum(c) for c in zip(*rows)]
    near = [[x - Fraction(s, n) for x, s in zip(r, sums)] for r in rows]
    size = range(len(sums))
    return rows, sums, np.array([[float(sum(r[i] * r[j] for r in near) / n) for j in size] for i in size])


@pytest.fixture(scope="module")
def vectors():
    r = random.Random(1)
    own = [[r.gauss(0, 1), r.gauss(3, 2), r.gauss(-1000, 0.5), 5.0] for _ in range(200)]
    for v in own:
        v[3] = v[0] * 2 - v[1] + r.gauss(0, 0.1)
    odd = [None, [], [1.0, None, 2.0, 3.0], [nan, 1.0, 1.0, 1.0], [1.0, inf, 1.0, 1.0], [1.0, 2.0], [1e300, 0.0, 0.0, 0.0]]
    return own + own[:1] * 100 + own[50:80] + odd


def usable(v):
    return v is not None and len(v) == 4 and all(c is not None and isfinite(c) and abs(c) < 1e100 for c in v)


def test_components(spark, vectors):
    table = vectors_table(spark, vectors)
    learned = whitening.fit(table, "embedding", components=3, scale=256)
    rows, sums, covariance = plain([v for v in vectors if usable(v)], 256)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert learned.rows == len(rows)
    assert np.allclose(learned.variances, values[:3], rtol=1e-10)
    assert np.allclose(learned.explained, values[:3] / values.sum())
    assert learned.identity_error < 1e-9
    got = {r["row"]["vec_id"]: r["found"] for r in whitening.whiten(table, learned).collect()}
    assert len(got) == len(vectors)
    white = {}
    for i, v in enumerate(vectors):
        assert (got[i] is not None) == usable(v)
        if usable(v):
            x = tuple(floor(256 * c) for c in v)
            assert got[i]["deviation"] == sum((len(rows) * a - s) ** 2 for a, s in zip(x, sums))
            assert white.setdefault(x, got[i]["whitened"]) == got[i]["whitened"]
    assert np.allclose(np.cov(np.array(list(white.values())).T, bias=True), np.eye(3), atol=1e-9)


def test_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[0.0, 0.0], [0.0, 2.0], [0.0, 4.0]]):
        table = vectors_table(spark, vectors)
        learned = whitening.fit(table)
        got = [r["found"]["whitened"] for r in whitening.whiten(table, learned).collect() if r["found"]]
        if len(vectors) == 3:
            assert [[w and abs(round(w, 6)) for w in row] for row in got] == [[1.224745, None], [0.0, None], [1.224745, None]]
            assert learned.explained.tolist() == [1.0, 0.0] and learned.identity_error < 1e-9
        else:
            assert learned.identity_error is None and got == ([[None, None]] if vectors and vectors[0] else [])


def test_sums_beyond_64_bits(spark):
    vectors = [[2.0**38 * s, 2.0**37 * t] for s, t in ((1, 1), (-1, 1), (1, -1), (0, 0.5))]
    learned = whitening.fit(vectors_table(spark, vectors))
    assert np.allclose(learned.variances, np.linalg.eigvalsh(plain(vectors, 256)[2])[::-1], rtol=1e-12)
    assert all(r["found"]["deviation"] is None for r in whitening.whiten(vectors_table(spark, vectors), learned).collect())
