"""Secret scans against Python's regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from feedloom.llm.secrets import document_secrets, find_secrets, learn_weights, redact, redact_documents, sample_tokens

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _expected(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_fixed_patterns_equal_pythons(spark):
    rng = random.Random(3)
    bits = ["password", "Token", "api_key", "APIKEY", " = ", ":", '"', "abc", "secret99", "AKIA", "Q7" * 9, "0af3" * 7, "é", "\n", "𝄞", " "]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 14))) for _ in range(400)] + [None, "", "password = token = abcdef12"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, base string")
    found = find_secrets(docs, [0.0] * 67 * 67, threshold=1.0)
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found.collect()} == {i: _expected(t or "") for i, t in enumerate(texts)}


def _texts(spark):
    rng = random.Random(5)
    words = ["the", "quick", "network", "configuration", "handler", "reading", "station", "over", "international", "request"]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(80)]
    return spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, row string")


def test_models_tell_keys_from_names(spark):
    weights = learn_weights(sample_tokens(_texts(spark)))
    key, name = "wJalrXUtnFEMI7K7MDENGbPxRfiCYzEX", "international_configuration_handler_reading"
    docs = spark.createDataFrame([(f"use {key} with {name}",)], "text string")
    row = find_secrets(docs, weights).select("spans", redact(F.col("text"), F.col("spans")).alias("clean")).first()
    assert [tuple(s) for s in row["spans"]] == [(4, 3, 36, "random")]
    assert row["clean"] == f"use [SECRET] with {name}"


def test_what_a_pattern_leaves_of_a_token_is_judged(spark):
    weights = learn_weights(sample_tokens(_texts(spark)))
    access, key, name = "AKIA" + "Q7" * 8, "wJalrXUtnFEMI7K7MDENGbPxRfiCYzEX", "international_configuration_handler"
    texts = [f"use {access}/{key} now", f"use {key}/{access}/{key} now", f"use {name}/{access} now", f"use {access}/short now"]
    found = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"), weights)
    assert [r[0] for r in found.select(redact(F.col("text"), F.col("spans"))).collect()] == [
        "use [SECRET][SECRET] now", "use [SECRET][SECRET][SECRET] now", f"use {name}/[SECRET] now", "use [SECRET]/short now"]


def test_redacted_documents_keep_their_columns(spark):
    docs = _texts(spark).union(spark.createDataFrame([(900, "my token = abcdef123 ok", 23, "x"), (901, None, None, "x")], "a long, b string, c int, d string"))
    clean = redact_documents(spark, docs, "")
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("doc_id >= 900").orderBy("doc_id").select("text", "n_chars").collect() == [("my [SECRET] ok", 14), (None, None)]


def test_empty_tables(spark):
    docs = _texts(spark).limit(0)
    weights = learn_weights(sample_tokens(docs))
    assert set(weights) == {0.0} and find_secrets(docs, weights).count() == 0


def test_long_texts_with_many_matches(spark):
    """Every line has a made-up digest; time must not grow with the square of their number."""
    rng = random.Random(2)
    took = []
    for lines in (4_000, 40_000):
        text = "".join(f"{rng.getrandbits(128):032x}  𝄞 file-{i}\n" for i in range(lines))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        row = find_secrets(docs, [0.0] * 67 * 67, threshold=1.0).select("base", redact(F.col("text"), F.col("spans")).alias("clean")).first()
        took.append(time.monotonic() - start)
        assert [tuple(s) for s in row["base"]] == _expected(text)
        assert row["clean"] == re.sub("[0-9a-f]{32}", "[SECRET]", text)
    assert took[1] < 30 * took[0]


def test_documents_list_their_secrets_by_place(spark, tmp_path):
    texts = ["é token: abcdef12 and " + "0af3" * 7, "password=hunter22, AKIA" + "Q7" * 9, "nothing", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        want = [f"{kind}:{start}:{end}" for start, _, end, kind in _expected(text or "")]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [
            sum(w.startswith(kind) for w in want) for kind in ("assign", "access", "hex")]
        assert set(want) <= set(found[i]["spans"].split(",")) | {""}
