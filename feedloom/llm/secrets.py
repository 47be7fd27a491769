"""Secrets in texts: fixed patterns, and strings that look random to a pair of character models.

Patterns find assigned passwords and tokens, cloud access keys and long hexadecimal strings. Other
credentials have no fixed form, but their characters follow each other at random. Two first-order
Markov models, one of random strings and one of ordinary identifiers, are learned from labelled
samples; a long token whose transitions are likelier under the random one is a secret too.

Everything is DataFrame expressions: matches are found with regular expressions, and their places
follow from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (kind, pattern, group whose length counts, its least length), in the order that breaks ties
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
LEAST_LENGTH = 20  # of what the models judge: shorter strings hold too little evidence
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"

LEAST_DIFFERENT = 8  # characters in a token; rulers and fillers have fewer

# The models' characters: the ones that occur in TOKEN.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


BLOCK = 512  # steps of a walk whose results are gathered together


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a running position from 0: ``step`` gives the next position and an array of results.

    Appending copies an array, so results are gathered in blocks: the time grows with the number of items, not its square.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(acc: Column, item: Column) -> Column:
        at, found = step(acc["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(acc["found"], found).alias("found"))

    def block(done: Column, first: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        return F.array_append(done, F.aggregate(F.slice(items, first, F.lit(BLOCK)), F.struct(at.alias("at"), none.alias("found")), one))

    firsts = F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))
    blocks = F.aggregate(firsts, F.array().cast(f"array<struct<at:int,found:array<{kind}>>>"), block)
    return F.when(F.size(items) > 0, F.flatten(F.transform(blocks, lambda b: b["found"]))).otherwise(none)


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int,
             judge: Callable[[Column], Column] = lambda hit: F.lit(True)) -> Column:
    """All matches of one pattern as spans, without those with a too short group or that ``judge`` rejects."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), counted.alias("part"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        # the last gap has no match after it
        kept = F.when((F.length(x["part"]) >= least) & judge(x["hit"]), F.array(span)).otherwise(F.array()).cast(f"array<{SPAN}>")
        return F.coalesce(end, start), kept

    return F.when(text.rlike(pattern), _bound(steps, lambda s: _walk(s, step, SPAN))).otherwise(F.array().cast(f"array<{SPAN}>"))


def _replaced(text: Column, spans: Column, filling: Callable[[Column, Column], Column]) -> Column:
    """The text with ``filling(span, covered)`` in place of each span; ``covered`` is the end of all earlier ones."""
    def replace(chars: Column) -> Column:
        between = lambda start, end: F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), "")
        step = lambda at, span: (F.greatest(at, span["end"]), F.array(F.concat(between(at, span["start"]), filling(span, at))))
        rest = between(F.array_max(F.transform(spans, lambda span: span["end"])), F.size(chars))
        return F.concat(F.array_join(_walk(spans, step, "string"), ""), rest)

    return F.when(F.size(spans) > 0, _bound(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), replace)).otherwise(text)


def base_spans(text: Column) -> Column:
    """The fixed patterns' matches, by start and then by the patterns' order."""
    return F.array_sort(F.concat(*[_matches(text, i, *p) for i, p in enumerate(PATTERNS)]))


def _pairs(token: Column) -> Column:
    """Each pair of neighbouring characters of a token as one number from 0."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1),
                       lambda i: place(i) * len(ALPHABET) + place(i + 1))


def learn_weights(samples: DataFrame, smoothing: float = 1.0) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary.

    ``samples`` has the columns ``token`` and ``random`` (boolean). Characters outside the models'
    alphabet separate tokens; null tokens, null labels and single characters teach nothing. Pairs
    that a class never shows are smoothed, so without any samples all ratios are 0. The result has one
    number for each pair of characters, whatever the samples' size.
    """
    n = len(ALPHABET)
    tokens = samples.where("random is not null").select(
        "random", F.explode(F.split("token", r"[^A-Za-z0-9+/_=-]+")).alias("token")).where("length(token) > 1")
    seen = tokens.select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").count()
    counts = {True: [0] * n * n, False: [0] * n * n}
    for row in seen.collect():
        counts[row["random"]][row["pair"]] = row["count"]
    seen_after = {label: [sum(c[i * n:(i + 1) * n]) for i in range(n)] for label, c in counts.items()}
    # a pair that a class doesn't show is as likely there as its second character is at all
    single = {label: [(sum(c[j::n]) + smoothing) / (sum(c) + smoothing * n) for j in range(n)] for label, c in counts.items()}

    def chance(label: bool, pair: int) -> float:
        first, second = divmod(pair, n)
        return (counts[label][pair] + smoothing * n * single[label][second]) / (seen_after[label][first] + smoothing * n)

    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(n * n)]


def sample_tokens(docs: DataFrame, sample_docs: int = 1000) -> DataFrame:
    """Labelled tokens for :func:`learn_weights`, from at most ``sample_docs`` texts.

    Ordinary ones are the words of the texts that no fixed pattern matches, alone and joined into
    names and paths as programs write them. Random ones are digests of the same texts, as keys are commonly
    written: in hexadecimal and in Base64. Texts are chosen by their hash; nulls are left out, and a
    repeated text counts once.
    """
    digests = docs.where("text is not null").select(F.xxhash64("text").alias("h")).distinct()
    last = digests.orderBy("h").limit(sample_docs).agg(F.max("h")).first()[0]
    texts = docs.where(F.col("text").isNotNull() & (F.xxhash64("text") <= F.lit(last))).select("text").distinct()
    clean = texts
    for _, pattern, _, _ in PATTERNS:
        clean = clean.withColumn("text", F.regexp_replace("text", pattern, " "))
    words = clean.select(F.split("text", r"[^A-Za-z0-9]+").alias("words"))
    joined = lambda i: F.concat(F.get("words", i - 1), F.get(F.array(*map(F.lit, "_-/")), i % 3), F.get("words", i))
    plain = words.select(F.explode("words").alias("token"))
    names = words.where("size(words) > 1").select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), joined)).alias("token"))
    digest = F.sha2(F.col("text"), 256)
    keys = texts.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("token"))
    return plain.union(names).withColumn("random", F.lit(False)).union(keys.withColumn("random", F.lit(True)))


def find_secrets(docs: DataFrame, weights: list[float], threshold: float = 0.5) -> DataFrame:
    """Add ``base`` and ``spans`` to every row: the secrets in ``text`` as arrays of (start, rank, end, kind).

    ``base`` has the fixed patterns' matches. ``spans`` also has the tokens, or what the patterns leave of them,
    that the models find random: ``threshold`` is the least mean log-likelihood ratio per character pair.
    Places count characters from 0, the end is exclusive, and both arrays are sorted by start. A null
    or empty text has no secrets. Columns that ``docs`` already has under the two names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")  # folded into a constant
    found = docs.withColumn("base", base_spans(text))

    def is_random(token: Column) -> Column:
        ratio = F.aggregate(_pairs(token), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
        varied = F.size(F.array_distinct(F.split(token, ""))) >= LEAST_DIFFERENT
        return varied & (ratio >= threshold * (F.length(token) - 1))

    # spaces end a token, so with them in place of the patterns' matches, tokens are what the patterns leave
    blank = lambda span, covered: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(span["start"], covered), F.lit(0)))
    added = _bound(_replaced(text, F.col("base"), blank), lambda rest: _matches(rest, len(PATTERNS), RANDOM, TOKEN, 0, LEAST_LENGTH, is_random))
    return found.withColumn("spans", F.array_sort(F.concat("base", added)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap are replaced once."""
    return _replaced(text, spans, lambda span, covered: F.when(span["start"] >= covered, mark).otherwise(""))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Find the secrets of every document: counts by pattern, and all places."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_weights(sample_tokens(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in PATTERNS],
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace the secrets in the documents' texts; every document stays."""
    # the row travels as a struct, so that none of its columns can clash with those of the scan
    found = find_secrets(docs.select("text", F.struct("*").alias("row")), learn_weights(sample_tokens(docs)))
    found = found.select("row", redact(F.col("text"), F.col("spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean")}
    return found.select([(changed.get(c, F.col("row")[c])).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
