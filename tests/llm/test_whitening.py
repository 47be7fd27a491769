"""Exact eigenvalues against known matrices, and whitened vectors against plain floating-point algebra."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from feedloom.llm.whitening import ROOT_BITS, characteristic_polynomial, exact_products, largest_roots, whiten, whitened_embeddings


def test_polynomial_and_roots_of_known_matrices(spark):
    a = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # eigenvalues 3, 3 and 1
    polynomial = characteristic_polynomial(spark, a)
    assert polynomial == [1, -7, 15, -9]
    assert [round(r / 2**ROOT_BITS, 20) for r in largest_roots(polynomial, 8)] == [3, 3, 1]
    rng = random.Random(3)
    rows = np.array([[rng.randint(-10**12, 10**12) for _ in range(7)] for _ in range(5)], object)
    gram = rows.T @ rows
    polynomial = characteristic_polynomial(spark, gram)  # two eigenvalues are zero
    assert polynomial[1] == -np.trace(gram) and polynomial[6:] == [0, 0]
    # Newton's identities give the same coefficients from traces of powers
    powers, power = [], np.eye(7, dtype=int).astype(object)
    for _ in range(7):
        power = power @ gram
        powers.append(np.trace(power))
    e = [Fraction(1)]
    for k in range(1, 8):
        e.append(sum((-1) ** (i - 1) * e[k - i] * powers[i - 1] for i in range(1, k + 1)) / k)
    assert polynomial == [(-1) ** k * c for k, c in enumerate(e)]
    assert len(largest_roots(polynomial, 8)) == 5


def test_products_are_exact_for_large_entries():
    rng = np.random.default_rng(1)
    x = rng.integers(-2**62, 2**62, (50, 3))
    assert (exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def _check(rows, vectors, most):
    """Whitened rows against a decomposition of the covariance in floating-point numbers."""
    x = np.array(list(vectors.values()), float)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    found = defaultdict(dict)
    for r in rows:
        found[r["component"]][r["id"]] = r["whitened"]
        assert r["n"] == len(vectors) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-6)
    assert sorted(found) == list(range(1, most + 1))
    for k, column in found.items():
        expected = (x - x.mean(axis=0)) @ axes[:, k - 1] / np.sqrt(values[k - 1])
        got = np.array([column[i] for i in vectors])
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-6


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(500, 10)) * np.arange(1, 11) * 40 @ rng.normal(size=(10, 10))).astype(int) + 100_000
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + [(900, None, 0), (901, [], 0)], "id long, v array<long>, component int")
    rows = whiten(table, 8).collect()
    assert len(rows) == 4000
    _check(rows, vectors, 8)
    total = x.sum(axis=0)
    deviation = {i: int(((500 * v - total) ** 2).sum()) for i, v in enumerate(x)}
    assert all(r["deviation"] == deviation[r["id"]] for r in rows)


def test_equal_variances_and_missing_directions(spark):
    corners = [(i, [10 * (i & 1), 10 * (i >> 1 & 1), 7]) for i in range(4)] * 2  # a square: two equal variances, one of zero
    rows = whiten(spark.createDataFrame(corners + [(None, [0, 0, 7]), (None, [10, 10, 7])], "id long, v array<long>"), 8).collect()
    assert len(rows) == 20 and {r["component"] for r in rows} == {1, 2}
    assert all(r["identity_error"] < 1e-12 for r in rows)
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, v array<long>")
    assert whiten(same, 8).count() == whiten(same.limit(0), 8).count() == 0


def test_embeddings(spark, sf0001, odd):
    given = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null").collect()
    vectors = {r["vec_id"]: np.floor(np.array(r["embedding"]) * 1024) + 100_000 for r in given}
    _check(whitened_embeddings(spark, sf0001).withColumnRenamed("vec_id", "id").collect(), vectors, 8)
    given = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null")  # with nulls and repeated ids
    assert whitened_embeddings(spark, odd).count() == 8 * given.count()
