"""Language of each word in texts that switch languages, with a linear-chain conditional random field.

A word's score for a language is the sum of weights of its character n-grams, its affixes (n-grams that touch the
word's start or end) and its place in a lexicon of common words. Learned transitions tie neighbouring words
together, and the forward-backward algorithm turns both into probabilities. A text's language is the one with
the largest expected share of its words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.holdout import held_out
from feedloom.llm.words import text_slices

UNDETERMINED = "und"
CHAIN_WORDS = 64  # longer texts go on in the next chain
BUCKETS = 1 << 15  # of hashed features
SAMPLE_DOCUMENTS = 3000
LANGUAGE_DOCUMENTS = 30  # of each language at least, so that rare ones are learned too
SAMPLE_WORDS = 40  # from each document of the sample
COMMON_WORDS = 100  # of each language, in the lexicon

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def split_letters(text: bytes) -> list[bytes]:
    """Words of letters; everything outside ASCII counts as one."""
    return text.translate(_LETTERS).split()


def _features(word: bytes, lexicon: frozenset[bytes]) -> list[int]:
    marked = b"^" + word + b"$"
    grams = [zlib.crc32(marked[i:i + n]) % BUCKETS for n in (2, 3, 4) for i in range(len(marked) - n + 1)]
    return [*grams, zlib.crc32(b"=" + word) % BUCKETS] if word in lexicon else grams


@dataclass
class Model:
    languages: list[str]
    lexicon: frozenset[bytes]
    weights: np.ndarray  # BUCKETS x languages
    transitions: np.ndarray  # from language x to language, as log-odds

    def emissions(self, words: list[bytes]) -> np.ndarray:
        """Log-odds of each language for each word by itself."""
        features = [_features(word, self.lexicon) for word in words]
        sizes = np.array([len(f) for f in features])
        flat = np.fromiter((f for row in features for f in row), np.int64, sizes.sum())
        sums = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes)
        return sums / np.sqrt(sizes)[:, None]


def forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each word's language, and expected transitions, for chains x words x languages."""
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    steps = local.shape[1]
    for t in range(steps):
        reached = local[:, t] * (forward[:, t - 1] @ move if t else 1)
        forward[:, t] = reached / reached.sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        left = (local[:, t] * backward[:, t]) @ move.T
        backward[:, t - 1] = left / left.sum(axis=1, keepdims=True)
    posterior = forward * backward
    posterior /= posterior.sum(axis=2, keepdims=True)
    # summed over all places at once: an array of every place's pairs would grow with the square of the languages
    before, after = forward[:, :-1], (local * backward)[:, 1:]
    before = before / ((before @ move) * after).sum(axis=2, keepdims=True)
    return posterior, move * np.tensordot(before, after, axes=((0, 1), (0, 1)))


def _switched_chains(samples: list[tuple[int, list[bytes]]], chains: int) -> tuple[list[bytes], np.ndarray]:
    """Chains that switch between texts of the sample every few words, as code-switched text does."""
    rng = np.random.default_rng(7)
    words, labels = [], []
    while len(words) < chains * CHAIN_WORDS:
        language, text = samples[rng.integers(len(samples))]
        start, length = rng.integers(len(text)), rng.integers(3, 25)
        words += (part := text[start:start + length])
        labels += [language] * len(part)
    return words[:chains * CHAIN_WORDS], np.array(labels[:chains * CHAIN_WORDS])


def train(samples: list[tuple[str, list[bytes]]], chains: int = 1000, rounds: int = 60) -> Model:
    """Fit the field to labelled word lists by gradient ascent on the likelihood of switched chains."""
    samples = [(language, words) for language, words in samples if words]
    languages = sorted({language for language, _ in samples})
    common = {language: Counter() for language in languages}
    for language, words in samples:
        common[language].update(words)
    lexicon = frozenset(w for c in common.values() for w, _ in c.most_common(COMMON_WORDS))
    k = len(languages)
    model = Model(languages, lexicon, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    if k < 2:
        return model
    words, labels = _switched_chains([(languages.index(language), w) for language, w in samples], chains)
    distinct = sorted(set(words))
    number = {word: i for i, word in enumerate(distinct)}
    row = np.array([number[word] for word in words])
    features = [_features(word, lexicon) for word in distinct]
    sizes = np.array([len(f) for f in features])
    flat = np.concatenate(features).astype(np.int64)
    scale = 1 / np.sqrt(sizes)
    truth = np.eye(k)[labels]
    seen = truth.reshape(chains, CHAIN_WORDS, k)
    moved = np.einsum("cti,ctj->ij", seen[:, :-1], seen[:, 1:])
    first = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    second = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    for step in range(1, rounds + 1):
        emissions = model.emissions(distinct)[row].reshape(chains, CHAIN_WORDS, k)
        posterior, expected = forward_backward(emissions, model.transitions)
        error = np.stack([np.bincount(row, (truth - posterior.reshape(-1, k))[:, j], len(distinct)) for j in range(k)], axis=1)
        spread = np.repeat(error * scale[:, None], sizes, axis=0)
        slopes = [np.stack([np.bincount(flat, spread[:, j], BUCKETS) for j in range(k)], axis=1) - 0.01 * model.weights,
                  moved - expected - 0.01 * model.transitions]
        for i, (values, slope) in enumerate(zip((model.weights, model.transitions), slopes)):  # Adam
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            values += 0.1 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return model


class Labeller:
    """Applies a model, with the scores of recent words kept."""

    MOST = 300_000

    def __init__(self, model: Model) -> None:
        self.model, self.rows = model, {}
        self.scores = np.zeros((1, len(model.languages)))  # row 0 pads the last chain of a text

    def posteriors(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """For each text, words x languages."""
        new = list(set().union(*texts).difference(self.rows))
        if len(self.rows) + len(new) > self.MOST:
            self.rows, self.scores = {}, self.scores[:1]
            new = list(set().union(*texts))
        if new:
            self.rows.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.emissions(new)])
        chains = [-(-len(words) // CHAIN_WORDS) for words in texts]
        rows = np.zeros((sum(chains), CHAIN_WORDS), np.int64)
        flat, at = rows.reshape(-1), 0
        starts = []
        for words, n in zip(texts, chains):
            flat[at:at + len(words)] = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            starts.append(at)
            at += n * CHAIN_WORDS
        posterior = forward_backward(self.scores[rows], self.model.transitions)[0].reshape(-1, len(self.model.languages))
        return [posterior[start:start + len(words)] for start, words in zip(starts, texts)]


def label_words(text: str, model: Model) -> list[tuple[str, str, float]]:
    """The words of one text with their language and its probability."""
    words = split_letters(text.lower().encode())
    if not words or not model.languages:
        return []
    posterior = Labeller(model).posteriors([words])[0]
    return [(w.decode("utf-8", "replace"), model.languages[p.argmax()], float(p.max())) for w, p in zip(words, posterior)]


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of ``docs`` (``doc_id``, ``text``): rows (doc_id, lang_pred, score), one for each document.

    ``score`` is the expected share of the text's words in that language. Null texts, texts without a letter and
    any text under a model without languages are ``und`` with score 0. Of languages that tie, the first one in
    ``model.languages`` is taken. Repeated rows are each reported, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        names = shared.value.languages
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                words = [split_letters(text) if names else [] for text in texts]
                means = [p.mean(axis=0) if len(p) else None for p in labeller.posteriors(words)] if any(words) else [None] * len(words)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([UNDETERMINED if m is None else names[m.argmax()] for m in means], pa.string()),
                    pa.array([0.0 if m is None else min(1.0, m.max()) for m in means], pa.float64())], ["doc_id", "lang_pred", "score"])

    text = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return docs.select("doc_id", text.cast("binary").alias("text")).mapInArrow(
        identify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def train_on_documents(docs: DataFrame) -> Model:
    """Learn from ``lang`` and ``text`` of documents that aren't held out, chosen by a hash.

    They are 3,000 of all documents and the first 30 of each language. A language with fewer is learned from repeated ones.
    Each document teaches by ``SAMPLE_WORDS`` consecutive words, from a place that its hash names.
    """
    known = docs.where("lang is not null and text is not null").where(~held_out()).select(
        "lang", F.lower("text").cast("binary").alias("text"), F.xxhash64("doc_id").alias("place"))
    last = known.select("place").orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    # Spark keeps the first rows of each language in every task before it brings them together
    first = known.select("lang", "place").withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    bounds = first.where(F.col("n") <= LANGUAGE_DOCUMENTS).groupBy("lang").agg(
        F.greatest(F.max("place"), F.lit(last).cast("long")).alias("last"))
    chosen = known.join(F.broadcast(bounds), "lang").where("place <= last")  # a row for each language

    def excerpt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                words = [split_letters(text) for text in texts]
                starts = [place % max(1, len(w) - SAMPLE_WORDS) for place, w in zip(part.column("place").to_pylist(), words)]
                cut = [w[s:s + SAMPLE_WORDS] for s, w in zip(starts, words)]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(cut, pa.list_(pa.binary()))], ["lang", "words"])

    rows = chosen.select("lang", "text", "place").mapInArrow(excerpt, "lang string, words array<binary>")
    samples = [(r["lang"], [bytes(w) for w in r["words"]]) for r in rows.collect() if r["words"]]
    sizes = Counter(language for language, _ in samples)
    return train([sample for sample in samples for _ in range(-(-LANGUAGE_DOCUMENTS // sizes[sample[0]]))])


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document with a model learned from the labelled ones."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return identify_languages(docs, train_on_documents(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
