"""Toxic documents: terms of a learned lexicon, misspelled ones included, weighed by their context.

The lexicon comes from labelled documents: whole words and word stems that toxic ones hold far more often than
others, each with a weight. Its words form a trie. The trie and the Levenshtein automata of its words are read as one automaton, whose states are built as
texts need them, so a new word costs a step for each of its letters, however large the lexicon is.

A term counts in full where it is said and little where it is quoted: a window around each occurrence tells.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.holdout import held_out
from feedloom.llm.rows import row_key, without_rows
from feedloom.llm.words import split_words, text_slices
from feedloom.session import materialize

THRESHOLD = 0.3
QUOTED_WEIGHT = 0.25  # of a term between quotation marks or beside a word that reports speech
WINDOW_CHARS = 80  # on each side of a term
STEM_LETTERS = range(4, 8)
MOST_OCCURRENCES = 5.0  # of one term that add to a text's score
LEAST_LETTERS = 5  # of a word that may be misspelled by one letter
MARKS = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\x80-\xbf]")  # typographic marks and spaces, which would stick to words
OPENING = re.compile(r"""(?:^|[\s(\[])["'“„«‘]|[“„«]""")
CLOSING = re.compile(r"""["'”“»’](?=$|[\s)\].,;:!?])""")
REPORTING = re.compile(r"\b(?:said|says|wrote|writes|called|quoted?|quoting|the (?:word|term|insult|slur))\b")


@dataclass
class Lexicon:
    """Terms (stems end in an asterisk) with the log-odds that one occurrence adds."""

    weights: dict[str, float] = field(default_factory=dict)
    ordinary: set[str] = field(default_factory=set)  # words that only look like a term or start like a stem
    bias: float = -3.0  # log-odds of a text without terms


class TermFinder:
    """Finds the lexicon's term for a word: itself, a stem it starts with, or a word one letter away."""

    MOST = 400_000

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        for word in lexicon.weights:
            if len(word) >= LEAST_LETTERS and word[-1] != "*":
                node = 0
                for letter in word:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                self.term[node] = word
        self.states: dict[frozenset, int] = {}
        self.edits: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[str | None] = []
        self.start = self._state({0: 0})
        self.clean: set[bytes] = set()
        self.toxic: set[bytes] = set()

    def _state(self, edits: dict[int, int]) -> int:
        """The number of the state that stands at these trie nodes after so many edits each."""
        for node, n in list(edits.items()):
            if n == 0:  # a letter of the term is missing in the word
                for child in self.children[node].values():
                    edits.setdefault(child, 1)
        key = frozenset(edits.items())
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.edits.append(key)
            self.steps.append({})
            self.found.append(next((self.term[node] for node, _ in sorted(key, key=lambda x: x[1]) if node in self.term), None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, n in self.edits[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    after[child] = min(n, after.get(child, n))
                elif n == 0:  # another letter
                    after.setdefault(child, 1)
            if n == 0:  # a letter too many
                after.setdefault(node, 1)
        return self._state(after)

    def misspelled(self, word: str) -> str | None:
        """The lexicon's word that ``word`` is at most one letter away from."""
        state = self.start
        for letter in word:
            step = self.steps[state].get(letter)
            if step is None:
                step = self.steps[state][letter] = self._step(state, letter)
            state = step
        return self.found[state]

    def look_up(self, word: str) -> list[str]:
        """All terms that a word stands for: itself and its stems, or else the word that it misspells."""
        if word in self.lexicon.ordinary:
            return []
        stems = (word[:n] + "*" for n in STEM_LETTERS if len(word) > n)
        known = [term for term in (word, *stems) if term in self.lexicon.weights]
        near = None if known or len(word) < LEAST_LETTERS - 1 else self.misspelled(word)
        return [near] if near else known

    def terms(self, text: bytes) -> set[bytes]:
        """The words of a lower-case text that stand for a term."""
        words = set(split_words(MARKS.sub(b" ", text) if b"\xe2\x80" in text or b"\xc2" in text else text))
        new = words - self.clean
        if new:
            if len(self.clean) > self.MOST:
                self.clean.clear()
            for word in new - self.toxic:
                (self.toxic if self.look_up(word.decode("utf-8", "replace")) else self.clean).add(word)
        return words & self.toxic


def is_reported(text: str, start: int, end: int) -> bool:
    """Whether the window around a term shows that somebody else's words are quoted."""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    opened, closed = list(OPENING.finditer(before)), CLOSING.search(after)
    if opened and closed and not CLOSING.search(before, opened[-1].end()) and not OPENING.search(after[:closed.start()]):
        return True
    return bool(REPORTING.search(before[-WINDOW_CHARS // 2:]))


def occurrences(text: bytes, finder: TermFinder) -> dict[str, float]:
    """How often each word that stands for a term is said in a lower-case text; reported ones count in part."""
    found = finder.terms(text)
    whole = text.decode("utf-8", "replace") if found else ""
    counts = {}
    for word in (w.decode("utf-8", "replace") for w in found):
        places = re.finditer(rf"(?<![^\W_]){re.escape(word)}(?![^\W_])", whole)
        counts[word] = sum(QUOTED_WEIGHT if is_reported(whole, *m.span()) else 1.0 for m in places)
    return counts


def term_counts(words: dict[str, float], finder: TermFinder) -> dict[str, float]:
    """Occurrences by term, none above ``MOST_OCCURRENCES``."""
    counts: dict[str, float] = defaultdict(float)
    for word, n in words.items():
        for term in finder.look_up(word):
            counts[term] = min(MOST_OCCURRENCES, counts[term] + n)
    return counts


def score_text(text: bytes, finder: TermFinder) -> tuple[float, int]:
    """The score of a lower-case text, and how many of the lexicon's terms it holds."""
    counts = term_counts(occurrences(text, finder), finder)
    odds = finder.lexicon.bias + sum(finder.lexicon.weights[term] * n for term, n in counts.items())
    return 1 / (1 + math.exp(-odds)), len(counts)


SAMPLE_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 6  # toxic ones that a term must occur in
LEAST_LIFT = 5  # how many times more often a toxic document holds a term than another one does
MOST_CANDIDATES = 100_000
MOST_TERMS = 300


def _terms(text: bytes) -> set[str]:
    """The words of a text and their stems, which end in an asterisk."""
    words = {word.decode("utf-8", "replace") for word in set(split_words(text))}
    words = {word for word in words if word.isalpha() and len(word) > 2}
    return words.union(word[:n] + "*" for word in words for n in STEM_LETTERS if len(word) > n)


def _count_terms(texts: DataFrame, among: set[str] | None = None) -> DataFrame:
    """In how many of the texts each term occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for _, part in text_slices(batch, "text"):
                for text in part:
                    counts.update(_terms(text) if shared.value is None else _terms(text) & shared.value)
            yield pa.RecordBatch.from_pydict({"term": pa.array(counts.keys(), pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})

    return texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _branching(toxic: dict[str, int]) -> set[str]:
    """The terms without the stems that merely shorten one other term."""
    longest: dict[str, int] = defaultdict(int)
    for term, n in toxic.items():
        letters = term.rstrip("*")
        for stem in (letters + "*" if not term.endswith("*") else "", letters[:-1] + "*"):
            longest[stem] = max(longest[stem], n)
    return {term for term, n in toxic.items() if not term.endswith("*") or longest[term] < 0.9 * n}


def fit_weights(rows: list[dict[str, float]], toxic: list[bool], silent: tuple[int, int]) -> tuple[dict[str, float], float]:
    """Logistic regression on term counts: the terms' weights, none negative, and the bias.

    ``silent`` counts the other and the toxic texts without any term, which only bear on the bias.
    """
    terms = sorted(set().union(*rows))
    weights, bias = np.zeros(0), 0.0
    while True:
        column = {term: i for i, term in enumerate(terms)}
        x = np.zeros((len(rows) + 2, len(terms) + 1))
        x[:, -1] = 1
        for i, row in enumerate(rows):
            for term, n in row.items():
                if term in column:
                    x[i, column[term]] = n
        y = np.array([*toxic, False, True], float)
        times = np.array([1.0] * len(rows) + [silent[0] + 1, silent[1]])
        ridge = np.diag([0.02] * len(terms) + [1e-6])
        w = np.zeros(len(terms) + 1)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (times * (y - p)) - ridge @ w
            step = np.linalg.solve(x.T @ (x * (times * p * (1 - p))[:, None]) + ridge, slope)
            w += step / max(1.0, np.abs(step).max() / 2)
        if (w[:-1] > 0).all():
            return dict(zip(terms, w[:-1].tolist())), float(w[-1])
        terms = [term for term, weight in zip(terms, w) if weight > 0]


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Learn the terms that mark toxic texts from a bounded sample of ``text`` (lower case, binary) and ``toxic``.

    A term must occur in six toxic texts and five times as often there as elsewhere. The 300 that say most are
    weighed together by logistic regression. Without such terms the lexicon is empty.
    """
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    most = _count_terms(texts.where("toxic")).where(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("n"), "term")
    toxic = {r["term"]: r["n"] for r in most.limit(MOST_CANDIDATES).collect()}
    clean = {r["term"]: r["n"] for r in _count_terms(texts.where("not toxic"), set(toxic)).collect()}
    if not toxic:
        return Lexicon()
    lift = {t: n / total[True] * (total.get(False, 0) + 1) / (clean.get(t, 0) + 0.5) for t, n in toxic.items()}
    terms = _branching({t: n for t, n in toxic.items() if lift[t] >= LEAST_LIFT})
    terms = sorted(terms, key=lambda t: (-toxic[t] * math.log(lift[t]), t))[:MOST_TERMS]
    candidates = texts.sparkSession.sparkContext.broadcast(Lexicon(dict.fromkeys(terms, 0.0)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(candidates.value)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                words = [list(occurrences(text, finder).items()) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(words, pa.map_(pa.string(), pa.float64()))], ["toxic", "words"])

    # at most a row for each text of the sample, with the few words that matter
    found = texts.select("text", "toxic").mapInArrow(find, "toxic boolean, words map<string,double>")
    rows = found.where("size(words) > 0").collect()
    held = {label: Counter(word for row in rows if row["toxic"] == label for word in row["words"]) for label in (True, False)}
    ordinary = {word for word, n in held[False].items() if n >= held[True][word]}
    finder = TermFinder(Lexicon(candidates.value.weights, ordinary))
    counts = [term_counts(row["words"], finder) for row in rows]
    said = [(c, row["toxic"]) for c, row in zip(counts, rows) if c]
    if not said:
        return Lexicon()
    spoken = Counter(label for _, label in said)
    weights, bias = fit_weights([c for c, _ in said], [label for _, label in said],
                                (total.get(False, 0) - spoken[False], total[True] - spoken[True]))
    return Lexicon(weights, ordinary, min(bias, Lexicon.bias))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) from 0 to 1: rows (doc_id, score, n_terms), one for each document.

    A text without toxic terms, null and empty ones included, scores below 0.05. Texts are read whole, repeated rows are
    scored alike, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(shared.value)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                scores, terms = zip(*(score_text(text, finder) for text in texts))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64()),
                                                  pa.array(terms, pa.int64())], ["doc_id", "score", "n_terms"])

    return docs.select("doc_id", _plain(F.col("text")).alias("text")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, n_terms long")


def _plain(text: Column) -> Column:
    """Lower-case bytes."""
    return F.lower(text).cast("binary")


def lexicon_from_labels(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from the labelled documents that aren't held out: from 20,000 of them, chosen by a hash, if there are more."""
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out()).select(
        "doc_id", (F.col("toxic") == 1).alias("toxic"), F.xxhash64("doc_id").alias("place"))
    last = known.select("place").orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    chosen = known.where(F.col("place") <= F.lit(last)).select("doc_id", "toxic")
    texts = docs.select("doc_id", _plain(F.col("text")).alias("text")).join(chosen, "doc_id")
    return learn_lexicon(materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a lexicon learned from their labels."""
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    scores = score_toxicity(docs, lexicon_from_labels(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_terms")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out the documents that score as toxic."""
    lexicon = lexicon_from_labels(docs, spark.read.parquet(f"{base}/labels.parquet"))
    scores = score_toxicity(docs.select(row_key().alias("doc_id"), "text"), lexicon)
    return without_rows(docs, scores.where(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias("key")))
