"""The whole pipeline on invented documents; the toxic word and the credential are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(11)
    text = lambda n=40: " ".join(f"word{rng.randrange(400)}" for _ in range(n))
    passage, copied = text(12), text(60)
    texts = {i: text() + (" zurbel" if i % 5 == 0 else "") for i in range(400)}
    texts |= {1000: copied, 1001: copied + " end", 1002: f"{text()} {passage} {text()}", 1003: f"{text()} password=hunter2x {text(5)}"}
    documents = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()],
                                      "doc_id long, text string, lang string, source string, n_chars int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == documents.columns
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept) == {i for i in texts if i >= 1000 or i % 5} - {1001, 1002}
    assert "[SECRET]" in kept[1003] and all(kept[i] == texts[i] for i in kept if i != 1003)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == set(kept)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_no_documents_and_no_models_data(spark, tmp_path, name, stage):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int, score double, key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = stage(spark, docs, str(tmp_path))
    assert found.count() == 0 and (name == "packing" or found.columns == docs.columns)
