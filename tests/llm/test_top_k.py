"""Top-k search against all inner products."""

from __future__ import annotations

import random

import pytest

from feedloom.llm.top_k import embedding_neighbours, top_k


def _expected(vectors, queries, k):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for q, v in queries:
        best = sorted((-dot(v, w), i) for i, w in vectors if i != q)[:k]
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("spread, size", [(3, 900), (2000, 600), (2 * 10**8, 60)])
def test_equals_all_products(spark, monkeypatch, spread, size):
    monkeypatch.setattr("feedloom.llm.top_k.QUERY_BLOCK", 10)
    monkeypatch.setattr("feedloom.llm.top_k.DATA_BLOCK", 200)
    rng = random.Random(size)
    centres = [[rng.randint(-5 * spread, 5 * spread) for _ in range(4)] for _ in range(5)]
    vectors = [(i, [c + rng.randint(-spread, spread) for c in rng.choice(centres)]) for i in range(size)]
    vectors += [(size + i, vectors[0][1]) for i in range(100)]  # one vector many times
    rows = spark.createDataFrame([(*v, 1) for v in vectors], "id long, v array<long>, cell int")
    queries = [v for v in vectors if v[0] % 20 == 0]
    found = top_k(rows, rows.where("id % 20 = 0"), 6)
    assert sorted(map(tuple, found.collect())) == _expected(vectors, queries, 6)


def test_fewer_vectors_than_k_and_unusable_ones(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.25]), (1, [1.0, -1.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (100, [nan, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in embedding_neighbours(spark, str(tmp_path)).orderBy("rank").collect()] == [
        (0, 1, 1, 512 * 1024 - 256 * 1024), (0, 2, 2, 0)]


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, [1])], "id long, v array<long>"), spark.createDataFrame([], "id long, v array<long>")
    assert top_k(some, none, 3).count() == top_k(none, some, 3).count() == top_k(some, some, 3).count() == 0
