"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A signature has 32 values of 16 bits, in 8 chunks of 4. If two signatures differ in at most 15 values,
some chunk differs in one value at most (pigeonhole), so the two documents share one of the keys that
leave out one value of one chunk. At a similarity of 0.75, signatures differ in 8 values on average, and
fewer than one pair in 10,000 shares no key.

Keys only propose. Links are confirmed on the full shingle sets, without comparing all pairs of a group:

1. Documents with equal shingle sets form a class and go on as one document.
2. Every document of a bucket (the documents that share a key) is compared with the bucket's first one.
3. What is then still apart from its bucket's first document is compared with the bucket's other members,
   in blocks of bounded size, as they may be linked without the first one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.rows import row_key, without_rows
from feedloom.llm.words import WordIds, shingles, text_slices
from feedloom.operators.components import connected_components
from feedloom.session import materialize

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
CHUNKS, CHUNK_VALUES, VALUE_BITS = 8, 4, 16
BROADCAST_IDS = 500_000
BLOCK = 2000  # documents of one bucket that a task compares at a time

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit MinHash values for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    smallest = [np.minimum.reduceat(flat * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS)]
    # the low bits: the high ones of a minimum are mostly 0
    return np.stack(smallest, axis=1) & np.uint64((1 << VALUE_BITS) - 1)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each chunk and each value left out of it: chunk, place and the other values in one number."""
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK_VALUES)
    keys = np.empty(chunks.shape, np.uint64)
    for left_out in range(CHUNK_VALUES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(left_out)
        for i in range(CHUNK_VALUES):
            if i != left_out:
                key = (key << np.uint64(VALUE_BITS)) | chunks[:, :, i]
        keys[:, :, left_out] = key
    return keys.reshape(len(signatures), -1).astype(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            sets = [shingles(ids.of(text.lower().split()), SHINGLE_WORDS) for text in texts]
            full = [s for s in sets if len(s)]
            keys = iter(_keys(_signatures(full))) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "content", "keys"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            sets = [shingles(ids.of(text.lower().split()), SHINGLE_WORDS).view(np.int64) for text in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])


def _similar(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= LEAST_PERCENT * (F.size(a) + F.size(b) - shared)


def _buckets(documents: DataFrame) -> DataFrame:
    """Rows (key, id, first) of all documents that share a key; buckets with equal members count once."""
    members = documents.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")).distinct()
    shared = members.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first"),
                                        F.bit_xor(F.xxhash64("id")).alias("members")).where("size > 1")
    once = shared.groupBy("size", "first", "members").agg(F.min("key").alias("key")).select("key", "first")
    return members.join(once, "key")


def _blocks(buckets: DataFrame, label: DataFrame) -> DataFrame:
    """What is left to compare: rows (key, i, j, id, label, asks), a task for each (key, i, j).

    The documents that are apart from their bucket's first one ask; all documents of the bucket answer.
    """
    of_first = label.select(F.col("id").alias("first"), F.col("label").alias("first_label"))
    rows = buckets.join(label, "id").join(of_first, "first").withColumn("apart", F.col("label") != F.col("first_label"))
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("answering"),
                                    F.ceil(F.count_if("apart") / BLOCK).alias("asking")).where("asking > 0")
    rows = rows.join(sizes, "key")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    answers = rows.select("key", every("asking").alias("i"), own("answering").alias("j"), "id", "label", F.lit(False).alias("asks"))
    asks = rows.where("apart").select("key", own("asking").alias("i"), every("answering").alias("j"), "id", "label", F.lit(True).alias("asks"))
    return answers.union(asks)


def _links_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of labels that a confirmed link joins: enough of them to connect the labels, not all."""
    asks, answers = rows[rows["asks"]], rows[~rows["asks"]]
    sizes = answers["shingles"].map(len).to_numpy()
    labels = answers["label"].to_numpy()
    links, root = [], {}

    def find(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x]
        return x

    if len(asks) and len(answers):
        flat = np.concatenate(answers["shingles"].to_list())
        order = np.argsort(flat, kind="stable")
        owners, flat = np.repeat(np.arange(len(sizes)), sizes)[order], flat[order]
        for label, own in zip(asks["label"], asks["shingles"]):
            begin, end = np.searchsorted(flat, own), np.searchsorted(flat, own, "right")
            met = [owners[b:e] for b, e in zip(begin, end) if e > b]
            shared = np.bincount(np.concatenate(met), minlength=len(sizes)) if met else np.zeros(len(sizes), int)
            linked = 100 * shared >= LEAST_PERCENT * (sizes + len(own) - shared)
            for other in np.unique(labels[linked]):
                a, b = find(label), find(other)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    links.append((label, other))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Takes the columns ``doc_id`` (integer) and ``text`` and ignores others. Returns, for each row, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, its own included) and ``kept``
    (whether that is the row's own). Words are separated by ASCII white space, with A-Z lower-cased. A text of one to
    four words is one shingle. A null or blank text, or a null id, is linked with nothing. Rows that
    repeat an id count as one document with several texts. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, "doc_id long, n_shingles long, content binary, keys array<long>"), "signatures")
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    classes = linkable.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    first_of_class = linkable.join(classes, (linkable.content == classes.content) & (F.col("doc_id") == F.col("class_id")))
    buckets = materialize(_buckets(first_of_class), "buckets")

    involved = materialize(buckets.select(F.col("id").alias("doc_id")).distinct(), "involved")
    # a broadcast keeps the texts where they are; beyond the bound they are shuffled
    few = involved.count() <= BROADCAST_IDS
    again = texts.join(F.broadcast(involved) if few else involved, "doc_id", "left_semi")
    sets = materialize(again.mapInArrow(_shingle_sets, "id long, shingles array<long>"), "shingle-sets")
    with_first = buckets.where("id != first").select("id", "first").distinct().join(sets, "id").join(
        sets.select(F.col("id").alias("first"), F.col("shingles").alias("first_shingles")), "first")
    links = materialize(with_first.where(_similar("shingles", "first_shingles")).select(
        F.col("id").alias("a"), F.col("first").alias("b")), "links")

    known = connected_components(links, "a", "b").withColumnsRenamed({"node": "id", "component": "label"})
    label = materialize(buckets.select("id").distinct().join(known, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")), "labels")
    apart = _blocks(buckets, label).join(sets, "id")
    more = apart.groupBy("key", "i", "j").applyInPandas(_links_in_block, "a long, b long")

    copies = linkable.join(classes, "content").where("doc_id != class_id").select("doc_id", "class_id")
    components = connected_components(links.union(more).union(copies), "a", "b")
    component = F.coalesce("component", "doc_id")
    return signed.join(components, signed.doc_id == components.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if no row has an id."""
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text")).where("n_shingles > 0")
    groups = materialize(found.groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("component"), F.count("*").alias("copies")), "groups")
    ids = docs.select(row_key().alias("key"), "doc_id").distinct()
    first = groups.join(ids, "key").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"].alias("key"))
    left = without_rows(docs, groups.join(first, "key", "left_anti").select("key"))
    repeated = groups.where("copies > 1").select("key")
    if repeated.isEmpty():
        return left
    # rows that are equal in id and text share a key, so one of each is picked
    rows = left.select(F.struct("*").alias("row"), row_key().alias("key")).join(repeated, "key", "left_semi")
    return without_rows(left, repeated).union(rows.groupBy("key").agg(F.first("row").alias("row")).select("row.*"))
