"""Stupid-backoff scores: how well each document is predicted by the n-grams of the whole corpus.

A word's score is the share of its context's occurrences that it follows, if that n-gram is known, and otherwise
0.4 times its score in a context shorter by one word.

Counting and scoring are joins on n-grams. To keep frequent n-grams from piling up in one place, documents are
gathered in segments, and a segment asks for each of its distinct n-grams once. The questions are dealt out by
the n-gram's hash. Each part of that count table adds up what all segments bring and answers with the totals,
which every segment then joins to its own n-grams and sums up by document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import WordIds, gram_ids, split_words, text_slices
from feedloom.session import materialize

BACKOFF = 0.4
LEAST_COUNT = 2  # a longer n-gram that occurs less often is unknown; words are always known
SEGMENT_WORDS = 1_000_000  # the more a segment holds, the fewer n-grams are asked for twice
PART_GRAMS = 4_000_000  # in one part of the count table, before equal ones meet


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: all their lowest bytes, then all the next ones, and so on. High bytes are mostly alike."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    """Each number less the one before; ``np.cumsum`` undoes it, also where a step is below zero and wraps around."""
    return np.diff(values, prepend=np.uint64(0))


def _segment(number: int, ids: list, lengths: list[int], words: list[np.ndarray]) -> pa.RecordBatch:
    terms, tokens, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    # frequent terms get small numbers, and terms about as frequent stay sorted: both take less room
    order = np.lexsort((terms, -np.log2(counts).astype(np.int64)))
    return pa.RecordBatch.from_arrays([
        pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
        pa.array([np.array(lengths, np.int32)], pa.list_(pa.int32())), pa.array([_packed(_steps(terms[order]))], pa.binary()),
        pa.array([_packed(np.argsort(order)[tokens])], pa.binary())], ["segment", "doc_ids", "lengths", "terms", "tokens"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_ids, number = WordIds(), 0
    ids, lengths, words = [], [], []
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            found = [word_ids.of(split_words(text)) for text in texts]
            ids += part.column("doc_id").to_pylist()
            lengths += map(len, found)
            words += found
            if sum(lengths) >= SEGMENT_WORDS or len(ids) >= SEGMENT_WORDS:
                yield _segment(number, ids, lengths, words)
                ids, lengths, words, number = [], [], [], number + 1
    if ids:
        yield _segment(number, ids, lengths, words)


def _array(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy()


def _grams(batch: pa.RecordBatch, row: int, order: int, parts: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Document lengths, the n-gram that ends at each word for each n, and where the word stands in its document."""
    lengths = _array(batch, "lengths", row)
    words = np.cumsum(_unpacked(batch.column("terms")[row].as_py()))[_unpacked(batch.column("tokens")[row].as_py())]
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = [np.concatenate([np.zeros(min(n - 1, len(words)), np.uint64), gram_ids(words, n)]) for n in range(1, order + 1)]
    return lengths, [gram >> _spare_bits(parts) for gram in grams], place


def _spare_bits(parts: int) -> np.uint64:
    """How many bits of a 64-bit id can go, so that 48 still tell the n-grams of one part from each other."""
    return np.uint64(max(0, 16 - parts.bit_length()))


def _asked(grams: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, sorted, and their counts."""
    inside = [gram[place >= n] for n, gram in enumerate(grams)]  # without those that reach into another document
    return np.unique(np.concatenate(inside), return_counts=True)


def _places(distinct: np.ndarray, grams: np.ndarray, parts: int) -> np.ndarray:
    """Where each n-gram stands among the distinct ones, which are sorted and hold it.

    Ids are hashes and thus evenly spread: a table of where each leading run of bits begins ends a few steps before
    the place. A binary search jumps through memory and takes several times as long.
    """
    rest = 64 - _spare_bits(parts) - len(distinct).bit_length()
    lead = lambda ids: (ids >> rest).astype(np.int64)
    places = np.concatenate([[0], np.cumsum(np.bincount(lead(distinct)))])[lead(grams)]
    before = np.flatnonzero(distinct[places] != grams)
    while len(before):
        places[before] += 1
        before = before[distinct[places[before]] != grams[before]]
    return places


def _ask(order: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, grams, place = _grams(batch, row, order, parts)
                distinct, counts = _asked(grams, place)
                # equal slices of the range of ids, so that sorted n-grams are sorted by part as well
                part = ((distinct >> (np.uint64(32) - _spare_bits(parts))) * np.uint64(parts)) >> np.uint64(32)
                names, starts = np.unique(part, return_index=True)
                pieces = lambda values, code: pa.array([code(piece) for piece in np.split(values, starts[1:])][:len(names)], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(names.astype(np.int64)), pa.array([batch.column("segment")[row].as_py()] * len(names), pa.int64()),
                    pieces(distinct, lambda piece: _packed(_steps(piece))), pieces(counts, _packed)],
                    ["part", "segment", "grams", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """How often the other segments have each n-gram, for every segment that asked, in the order of its question.

    Most n-grams occur in one segment only, and zeros take hardly any room.
    """
    asked = [np.cumsum(_unpacked(piece)) for piece in table.column("grams").to_pylist()]
    counts = np.concatenate([_unpacked(piece) for piece in table.column("counts").to_pylist()]).astype(np.int64)
    _, inverse = np.unique(np.concatenate(asked), return_inverse=True)
    others = np.bincount(inverse, counts)[inverse].astype(np.int64) - counts
    ends = np.cumsum([len(piece) for piece in asked])
    return pa.table({"segment": table.column("segment"), "part": table.column("part"),
                     "others": pa.array([_packed(piece) for piece in np.split(others, ends[:-1])], pa.binary())})


def _score(order: int, parts: int, corpus_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, grams, place = _grams(batch, row, order, parts)
                logs = np.zeros(len(place))
                if len(place):
                    distinct, own = _asked(grams, place)
                    answers = sorted(batch.column("answers")[row].as_py(), key=lambda a: a["part"])
                    totals = own + np.concatenate([_unpacked(a["others"]) for a in answers]).astype(np.int64)
                    context = totals[_places(distinct, grams[0], parts)]
                    logs = np.log10(context / corpus_words)
                    for n in range(1, order):
                        inside, longer = place >= n, np.ones(len(place), np.int64)
                        longer[inside] = totals[_places(distinct, grams[n][inside], parts)]
                        known = np.where(longer >= LEAST_COUNT, np.log10(longer / np.roll(context, 1)), logs + math.log10(BACKOFF))
                        logs, context = np.where(inside, known, logs), longer
                ends = np.concatenate([[0], np.cumsum(logs)])[np.cumsum(np.concatenate([[0], lengths]))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(_array(batch, "doc_ids", row).tolist() if not batch.column("doc_ids")[row].values.null_count
                             else batch.column("doc_ids")[row].as_py(), pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(np.diff(ends), pa.float64())], ["doc_id", "n_words", "log_score"])
    return score


def backoff_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by the n-grams, up to ``order`` words long, of all of them.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``log_score`` (the sum of the words' base-10
    logarithms) and ``mean_log_score`` (for each word; null without words). Words are lower-cased letters and digits.
    Null and empty texts have no words, repeated rows count and are scored each, and other columns are ignored. An
    n-gram is known by 48 bits of a hash within its part of the count table. One of two words
    or more that occurs only once in ``docs`` counts as unknown. A very long text is held whole by one task.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    segments = materialize(texts.mapInArrow(
        _gather, "segment long, doc_ids array<long>, lengths array<int>, terms binary, tokens binary"), "segments")
    corpus_words = segments.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()[0] or 1
    parts = max(1, math.ceil(order * corpus_words / PART_GRAMS))
    asked = segments.mapInArrow(_ask(order, parts), "part long, segment long, grams binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "segment long, part long, others binary")
    answers = answers.groupBy("segment").agg(F.collect_list(F.struct("part", "others")).alias("answers"))
    scored = segments.join(answers, "segment", "left").mapInArrow(
        _score(order, parts, corpus_words), "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_backoff_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document by the sequences of up to three words of all documents."""
    return backoff_scores(spark.read.parquet(f"{base}/documents.parquet"), order=3)
