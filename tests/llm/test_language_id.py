"""Language identification: exact probabilities on a small chain, and held-out accuracy on invented languages."""

from __future__ import annotations

import itertools
import random

import numpy as np

from feedloom.llm.language_id import (CHAIN_WORDS, document_languages, forward_backward, identify_languages, label_words,
                                      train)

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schu", "ter", "ich", "ung"], "cc": ["eau", "oi", "què", "lle"]}


def _text(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def _model():
    rng = random.Random(3)
    return train([(name, _text(rng, name, 40).encode().split()) for name in SYLLABLES for _ in range(60)], chains=200)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    emissions, moves = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    weight = {path: np.exp(sum(emissions[0, i, x] for i, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
              for path in itertools.product(range(3), repeat=5)}
    total = sum(weight.values())
    posterior, pairs = forward_backward(emissions, moves)
    for i, x in itertools.product(range(5), range(3)):
        assert np.isclose(posterior[0, i, x], sum(w for p, w in weight.items() if p[i] == x) / total)
    for a, b in itertools.product(range(3), repeat=2):
        assert np.isclose(pairs[a, b], sum(w * sum(q == (a, b) for q in zip(p, p[1:])) for p, w in weight.items()) / total)


def test_words_of_a_text_that_switches_languages():
    rng, text, truth = random.Random(8), [], []
    for name in ["aa", "cc", "bb", "aa"] * 5:
        text += _text(rng, name, 10).split()
        truth += [name] * 10
    found = label_words(" ".join(text), _model())
    assert len(found) == len(truth) > CHAIN_WORDS
    assert sum(name == want for (_, name, _), want in zip(found, truth)) > 0.95 * len(truth)


def test_held_out_documents_and_texts_without_letters(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, _text(rng, name, rng.choice([2, 20, 200])), name, "x") for i, name in enumerate(list(SYLLABLES) * 150)]
    rows += [(1000, None, "aa", "x"), (1001, "", "aa", "x"), (1002, "12 - 3 …", "aa", "x"), (1003, _text(rng, "aa", 9), None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    held = [(found[d]["lang_pred"], name) for d, _, name, _ in rows[:450] if found[d]["held_out"]]
    assert len(held) > 50 and sum(a == b for a, b in held) > 0.97 * len(held)


def test_a_rare_language_is_learned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedloom.llm.language_id.SAMPLE_DOCUMENTS", 20)
    rng = random.Random(4)
    names = ["aa", "bb"] * 400 + ["cc"] * 5
    docs = spark.createDataFrame([(i, _text(rng, name, 30), name) for i, name in enumerate(names)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["lang_pred"] for r in document_languages(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(800, 805)] == ["cc"] * 5
    assert sum(found[i] == names[i] for i in range(800)) > 780


def test_without_any_labels(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert identify_languages(docs, train([])).collect()[0]["lang_pred"] == "und"
    assert identify_languages(docs.limit(0), train([])).count() == 0
