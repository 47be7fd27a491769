"""Backoff scores against their definition."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import language_model
from feedloom.llm.language_model import backoff_scores, document_backoff_scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_the_definition(spark, monkeypatch, order):
    monkeypatch.setattr("feedloom.llm.language_model.PART_GRAMS", 500)
    rng = random.Random(order)
    texts = [" ".join(rng.choice(["the", "of", *map(str, range(40))]) for _ in range(rng.choice([0, 1, 2, 50]))) for _ in range(80)]
    texts += [None, "the the the", texts[3]]
    docs = [(t or "").split() for t in texts]
    counts = Counter(tuple(d[i:i + n]) for d in docs for n in range(1, order + 1) for i in range(len(d) - n + 1))
    total = sum(map(len, docs))

    def score(gram):
        if len(gram) == 1:
            return math.log10(counts[gram] / total)
        return math.log10(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 2 else math.log10(0.4) + score(gram[1:])

    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, segment int")
    found = {r["doc_id"]: r for r in backoff_scores(rows, order).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(docs):
        want = sum(score(tuple(words[max(0, j - order + 1):j + 1])) for j in range(len(words)))
        assert found[i]["n_words"] == len(words) and math.isclose(found[i]["log_score"], want, abs_tol=1e-9)
        assert (found[i]["mean_log_score"] is None) == (not words)


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus_scores_see_the_order_of_three_words(spark, tmp_path):
    # all four texts have equally common words and word pairs
    texts = ["red fox runs"] * 3 + ["old fox sleeps"] * 3 + ["red fox sleeps", "old fox runs"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["log_score"] for r in document_backoff_scores(spark, str(tmp_path)).collect()}
    assert math.isclose(found[0], found[3]) and math.isclose(found[6], found[7])
    assert found[6] < found[0] - 0.1


@pytest.mark.parametrize("parts", [1, 55, 100_000])
def test_places_of_ids_close_together_and_far_apart(parts):
    top = 2 ** (64 - int(language_model._spare_bits(parts))) - 1
    distinct = np.array([0, 1, 2, 3, 70, top // 2, top - 2, top - 1, top], np.uint64)
    grams = np.tile(distinct[::-1], 3)
    assert language_model._places(distinct, grams, parts).tolist() == [8, 7, 6, 5, 4, 3, 2, 1, 0] * 3
    assert language_model._places(distinct, grams[:0], parts).tolist() == []


def test_scoring_finds_counts_faster_than_by_binary_search():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2 ** 63, 1_000_000, np.uint64)
    lengths = np.full(1_000, 1_000, np.int32)
    terms, tokens = np.unique(words, return_inverse=True)
    segment = pa.RecordBatch.from_pydict({
        "doc_ids": [list(range(1_000))], "lengths": pa.array([lengths]),
        "terms": [language_model._packed(language_model._steps(terms))], "tokens": [language_model._packed(tokens)]})
    _, grams, place = language_model._grams(segment, 0, 3, 1)
    distinct, counts = language_model._asked(grams, place)
    answers = [[{"part": 0, "others": language_model._packed(np.zeros(len(distinct), np.uint64))}]]
    batch = segment.append_column("answers", pa.array(answers))

    def seconds(run):
        start = time.process_time()
        run()
        return time.process_time() - start

    search = min(seconds(lambda: [np.searchsorted(distinct, gram) for gram in grams]) for _ in range(2))
    score = min(seconds(lambda: list(language_model._score(3, 1, len(words))(iter([batch])))) for _ in range(2))
    assert score < search
