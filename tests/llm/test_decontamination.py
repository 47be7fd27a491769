"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm.decontamination import (SEGMENT_WORDS, SEGMENTS_PER_FILE, Windows, _lookup, contamination,
                                          document_contamination, drop_contaminated, find_passages, positional_index)
from feedloom.llm.words import SLICE_ROWS, WordIds

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items):
    windows = {}
    for item_id, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out)


def _found(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, segment int")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, items).collect())


def _case():
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "a", "Über", "x1"] + [f"w{i}" for i in range(30)])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(20)]
    items += [(20, None), (3, "the same id, once more"), (21, "the of the of the of the of the of the of")]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            words = _words(rng.choice(items)[1])
            start = rng.randint(0, max(0, len(words) - 12))
            parts += [", ".join(words[start:start + rng.randint(8, 20)]).upper(), word()]
        docs.append((i, "\n".join(parts)))
    return docs + [(60, None), (61, ""), (62, "...")], items


def test_equals_a_search_for_every_window(spark):
    docs, items = _case()
    assert _found(spark, docs, items) == _expected(docs, items)


def test_benchmark_blocks_and_small_segments_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.decontamination.BLOCK_BYTES", 300)
    docs, items = _case()
    assert _found(spark, docs, items) == _expected(docs, items)


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b")]) == []
    assert _found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_proximity_allows_shifted_words(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma new delta epsilon"), (2, "alpha gone and never delta")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string")
    index = positional_index(docs)
    assert find_passages(index, items).count() == 0
    assert {r["ordinal"] for r in find_passages(index, items, slop=1).collect()} == {0}


def test_documents_without_an_id_are_dropped_too(spark, tmp_path):
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "so one two three"), (None, "one three"), (4, "one two three"), (4, "four")], "doc_id long, text string")
    assert {(r["doc_id"], r["text"]) for r in drop_contaminated(spark, docs, str(tmp_path)).collect()} == {(None, "one three"), (4, "four")}


def test_few_distinct_words_take_bounded_memory_and_lose_nothing():
    rng = np.random.default_rng(5)
    names = [f"w{i}" for i in range(40)]
    text, item = ([names[i] for i in rng.integers(0, 40, n)] for n in (40_000, 12_000))
    item[500:530] = text[9_000:9_030]
    ids = WordIds().of([word.encode() for word in text])
    terms, number, counts = np.unique(ids, return_inverse=True, return_counts=True)
    windows = Windows([("a", " ".join(item).encode())])
    tracemalloc.start()
    window, start = _lookup(windows, terms.view(np.int64), counts, np.argsort(number, kind="stable"), 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6  # all places at once take over 600 MB
    places = {tuple(text[i:i + 10]): i for i in range(len(text) - 9)}
    want = {(i, places[tuple(item[i:i + 10])]) for i in range(len(item) - 9) if tuple(item[i:i + 10]) in places}
    assert set(zip(window.tolist(), start.tolist())) == want and len(want) >= 21


def test_documents_name_their_items_by_checksum(spark, tmp_path):
    words = [f"word{i}" for i in range(40)]
    docs = [(1, " ".join(words)), (2, "nothing of it"), (3, None)]
    items = [(10, " ".join(words[:12])), (9, " ".join(words[20:31])), (8, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda names: hashlib.sha256(names.encode()).hexdigest()
    assert sorted(map(tuple, document_contamination(spark, str(tmp_path)).collect())) == [
        (1, 40, 23, 2, digest("10,9"), True), (2, 3, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False)]


def test_few_segments_are_in_memory_together(spark):
    docs = spark.range(0, 10 * SLICE_ROWS, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("a "), -(-SEGMENT_WORDS // SLICE_ROWS)).alias("text"))
    files = positional_index(docs).groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 10
    assert max(f["count"] for f in files) <= SEGMENTS_PER_FILE
