"""Toxicity scores on invented texts; the toxic words are made up for the test too."""

from __future__ import annotations

import random

import pytest

from feedloom.llm.toxicity import (Lexicon, TermFinder, document_toxicity, drop_toxic, held_out, learn_lexicon,
                                   score_text, score_toxicity)

LEXICON = Lexicon({"blorgface": 6.0, "zurbel": 6.0, "quaxi*": 6.0}, {"blorgfaces"})


def _near(a: str, b: str) -> bool:
    """Whether two words are at most one inserted, left out or changed letter apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def test_automaton_equals_edit_distance():
    rng = random.Random(2)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(5, 7))) for _ in range(15)}
    finder = TermFinder(Lexicon(dict.fromkeys(words, 1.0)))
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(4, 8)))
        assert bool(finder.misspelled(word)) == any(_near(word, w) for w in words), word


@pytest.mark.parametrize("text, toxic", [
    ("you are a blorgface", True), ("you are a bl0rgface!", True), ("blorgfface", True), ("quaxilian", True), ("quaxi", False),
    ("blorgfaces are fish", False), ('he said "blorgface" twice', False), ("the word blorgface is rude", False),
    ('"hello" you zurbel "bye"', True), ("“zurbel”, wrote the paper", False), ("", False), ("kind words", False),
])
def test_misspellings_count_and_quotations_do_not(text, toxic):
    assert (score_text(text.encode(), TermFinder(LEXICON))[0] >= 0.3) == toxic


def _corpus(spark, n=1200):
    rng = random.Random(9)
    clean = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(n):
        words, toxic = [rng.choice(clean) for _ in range(30)], rng.random() < 0.2
        if toxic:
            words.insert(rng.randrange(30), rng.choice(["zurbel", "blorgface", "quaxi" + rng.choice("abcdefgh") + rng.choice("xyz")]))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic), 1))
    rows += [(n, None, 0.5), (n + 1, "", 0.5)]
    labels += [(n, None, 1), (n + 2, 1, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, toxic int, quality int"))


def test_learned_on_labels_and_right_on_others(spark, tmp_path):
    docs, labels = _corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scored = document_toxicity(spark, str(tmp_path)).join(labels, "doc_id", "left").where("held_out").collect()
    assert 200 < len(scored) < 400
    assert sum(r["predicted"] != (r["toxic"] or 0) for r in scored) <= 0.02 * len(scored)
    left = drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and 900 < left.count() < 1050
    unnamed = docs.union(spark.createDataFrame([(None, "word1 zurbel blorgface", 0.5), (None, "word1 word2", 0.5)], docs.schema))
    assert [r["text"] for r in drop_toxic(spark, unnamed, str(tmp_path)).where("doc_id is null").collect()] == ["word1 word2"]


def test_no_labels_and_no_documents(spark):
    texts = spark.createDataFrame([], "text binary, toxic boolean")
    lexicon = learn_lexicon(texts)
    assert lexicon.weights == {}
    docs = spark.createDataFrame([(1, "any text"), (1, None)], "doc_id int, text string")
    assert all(r["score"] < 0.3 for r in score_toxicity(docs, lexicon).collect())
    assert score_toxicity(docs.limit(0), lexicon).count() == 0
    assert docs.where(held_out()).count() in (0, 2)
