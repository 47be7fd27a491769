"""Near-duplicate groups against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random

import pytest

from feedloom.llm.near_duplicates import drop_near_duplicates, near_duplicates

WORDS = [f"w{i}" for i in range(3000)]


def _expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and group[a] != group[b] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {d: new if g == old else g for d, g in group.items()}
                    changed = True
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def _texts(rng: random.Random):
    rows = []
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randint(40, 120))]
        for _ in range(rng.randint(1, 6)):  # copies with more and more changed words
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append(" ".join(copy))
            base = copy
    shared = " ".join(rng.choice(WORDS) for _ in range(60))  # a long passage in otherwise different texts
    rows += [shared + " " + " ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(20)]
    rng.shuffle(rows)
    return [(100 + i, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = _texts(random.Random(seed)) + [(1, "one two"), (2, "ONE\\ttwo".replace("\\t", "\t")), (3, None), (4, ""), (5, " \n "), (6, "one")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found == _expected(rows)


def test_small_blocks_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.near_duplicates.BLOCK", 3)
    monkeypatch.setattr("feedloom.llm.near_duplicates.BROADCAST_IDS", 0)
    rows = _texts(random.Random(3))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == {
        d: group for d, (_, group, _) in _expected(rows).items()}


def test_empty_table_null_ids_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "q r s t u v"), (9, "q r s t u v"), (8, "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (7, 7), (7, 7), (8, 8), (9, 7)]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([("en", 3, "a b c d e f"), ("en", 1, "A b c d e f"), ("en", 2, "other words")],
                                 "lang string, doc_id long, text string")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {1, 2}


def test_one_row_stays_of_copies_with_missing_or_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "q r s t u v"), (None, "x y"), (None, "x y"), (8, None), (8, None)]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [
        (7, "a b c d e f"), (7, "q r s t u v"), (None, "x y"), (8, None), (8, None)]))
