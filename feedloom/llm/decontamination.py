"""Benchmark passages in training documents, found in a distributed positional inverted index.

The index is cut into segments of some hundred thousand words each. A segment is one row: its documents, its
distinct terms, and for each term the sorted positions where it occurs. It doesn't depend on a benchmark,
so one index serves any number of them.

A benchmark item is looked up by its windows of consecutive words. In each segment, a window starts from
its rarest term's positions, and the other terms' lists, shifted by their place in the window, are
intersected with them from the next rarest on. Segments are searched where they lie; only matches move.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.rows import row_key, without_rows
from feedloom.llm.words import WordIds, split_words, text_slices
from feedloom.session import materialize

WINDOW_WORDS = 10
SEGMENT_WORDS = 500_000
SEGMENTS_PER_FILE = 8  # a file's segments are in memory together, while it is written and while it is read
BLOCK_BYTES = 2 << 20  # of benchmark text that is sent to every executor at a time
CANDIDATES = 2_000_000  # places in a segment that are compared at a time

def _segment(number: int, ids: list, lengths: list[int], words: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(words) if words else np.empty(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    terms, counts = np.unique(flat, return_counts=True)
    column = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.RecordBatch.from_arrays([
        pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()), column(ids, pa.int64()),
        column(np.array(lengths, np.int32), pa.int32()), column(terms.view(np.int64), pa.int64()),
        column(counts.astype(np.int32), pa.int32()), column(order.astype(np.int32), pa.int32()),
    ], ["segment", "doc_ids", "lengths", "terms", "counts", "positions"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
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


def positional_index(docs: DataFrame) -> DataFrame:
    """Store the positions of all words of ``docs`` (``doc_id``, ``text``) and return the index, a row per segment."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return materialize(texts.mapInArrow(_index, "segment long, doc_ids array<long>, lengths array<int>, terms array<long>, "
                                                "counts array<int>, positions array<int>"), "positional-index", SEGMENTS_PER_FILE)


class Windows:
    """The windows of some benchmark items as arrays: terms (padded with 0), length and item of each."""

    def __init__(self, items: list[tuple[str | None, bytes]]) -> None:
        word_ids = WordIds()
        self.items, terms, lengths, owners = [i for i, _ in items], [], [], []
        for owner, (_, text) in enumerate(items):
            ids = word_ids.of(split_words(text))
            size = min(WINDOW_WORDS, len(ids))
            if size:
                views = np.lib.stride_tricks.sliding_window_view(ids, size)
                terms.append(np.pad(views, ((0, 0), (0, WINDOW_WORDS - size))))
                lengths += [size] * len(views)
                owners += [owner] * len(views)
        self.terms = np.concatenate(terms).view(np.int64) if terms else np.empty((0, WINDOW_WORDS), np.int64)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)


def _lookup(windows: Windows, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
            slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and start positions where every word lies within ``slop`` words of its place."""
    used = np.arange(WINDOW_WORDS) < windows.lengths[:, None]
    rank = np.minimum(np.searchsorted(terms.view(np.uint64), windows.terms.view(np.uint64)), len(terms) - 1)
    whole = np.flatnonzero(((terms[rank] == windows.terms) | ~used).all(axis=1))
    rank, lengths = rank[whole], windows.lengths[whole]
    rarest = np.argsort(np.where(used[whole], counts[rank], np.iinfo(np.int64).max), axis=1, kind="stable")
    begins = np.cumsum(counts) - counts
    keys = (np.repeat(np.arange(len(terms)), counts) << 32) + positions  # all lists in one, sorted by term and position

    # a text of few distinct words has each of them very often: take windows by the slice, so that memory stays bounded
    often = counts[rank[np.arange(len(whole)), rarest[:, 0]]]  # places of each window's rarest word
    found = []
    for rows in np.split(np.arange(len(whole)), np.searchsorted(np.cumsum(often), np.arange(CANDIDATES, often.sum(), CANDIDATES))):
        window = np.repeat(rows, often[rows])
        step = np.arange(len(window)) - np.repeat(np.cumsum(often[rows]) - often[rows], often[rows])
        start = positions[begins[rank[window, rarest[window, 0]]] + step] - rarest[window, 0]
        for k in range(1, WINDOW_WORDS):
            place = rarest[window, k]
            wanted = (rank[window, place] << 32) + start + place
            at = np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)
            keep = (np.abs(keys[at] - wanted) <= slop) | (k >= lengths[window])
            window, start = window[keep], start[keep]
        found.append((whole[window], start))
    return np.concatenate([window for window, _ in found]), np.concatenate([start for _, start in found])


def _searcher(shared, slop: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                array = lambda name: batch.column(name)[row].values.to_numpy().astype(np.int64)
                lengths, terms = array("lengths"), array("terms")
                if not len(terms) or not len(windows.terms):
                    continue
                ends = np.cumsum(lengths)
                window, start = _lookup(windows, terms, array("counts"), array("positions"), slop)
                doc = np.searchsorted(ends, start, "right")
                end = start + windows.lengths[window]
                inside = (start >= 0) & (doc < len(ends))
                inside &= end <= ends[np.minimum(doc, len(ends) - 1)]
                doc, item, start, end = doc[inside], windows.owners[window[inside]], start[inside], end[inside]
                # windows of one item overlap: join them to passages
                order = np.lexsort((start, item, doc))
                doc, item, start, end = doc[order], item[order], start[order], end[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(doc))[:len(head)] - 1
                offset = (ends - lengths)[doc[head]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("segment")[row].as_py()] * len(head), pa.int64()), pa.array(doc[head], pa.int64()),
                    pa.array([windows.items[i] for i in item[head]], pa.string()),
                    pa.array(start[head] - offset, pa.int64()), pa.array(end[tail] - offset, pa.int64()),
                ], ["segment", "ordinal", "item_id", "start", "end"])
    return search


def find_passages(index: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """Where items of ``benchmark`` (``item_id``, ``text``) occur in an index.

    A window is ten consecutive words of an item, or the whole item if it has fewer. With ``slop`` 0 windows
    match as exact phrases; otherwise every word may lie up to ``slop`` words from its place. Returns rows
    (segment, ordinal, item_id, start, end): the document's place in the index, the item's id as a string and the
    matched words of the document, counted from 0, the end exclusive. Items without words match nothing, and
    items that repeat an id match under that id. The benchmark is read in blocks of bounded size, each
    searched in turn.
    """
    spark = index.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Windows([(r["item_id"], bytes(r["text"])) for r in rows]))
        part = index.mapInArrow(_searcher(shared, slop), "segment long, ordinal long, item_id string, start long, end long")
        found = part if found is None else found.union(part)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that lie in a benchmark passage and the items that they come from.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any matched window),
    ``n_items`` and ``items`` (the matching items' ids, sorted as strings). Null and empty texts have no words,
    repeated rows are reported each, and an empty benchmark matches nothing. Other columns are ignored.
    """
    index = positional_index(docs)
    passages = find_passages(index, benchmark).groupBy("segment", "ordinal").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cover(acc, span):  # words covered so far, and up to where
        more = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], acc["at"]))
        return F.struct((acc["n"] + more).alias("n"), F.greatest(acc["at"], span["end"]).alias("at"))

    zero = F.lit(0).cast("long")
    hit = F.aggregate("spans", F.struct(zero.alias("n"), zero.alias("at")), cover, lambda acc: acc["n"])
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("ordinal", "doc"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return listed.join(passages, ["segment", "ordinal"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").cast("long").alias("n_words"),
        F.coalesce(hit, zero).alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    docs, benchmark = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out the documents that hold a passage of the benchmark."""
    found = contamination(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return without_rows(docs, found.where("n_hit > 0").select(F.col("doc_id").alias("key")))
