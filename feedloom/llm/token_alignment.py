"""Aligns two tokenizers over a corpus: which tokens of the one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text falls into groups. Most groups
hold one token of each, and the first token's id then tells the second's: these are only counted, in vectors as long as the
vocabulary. The ids of all other groups are counted as pairs, by a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.packing import load_encoding
from feedloom.session import materialize

OTHER_SPACE = r"\t\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = rf" \n{OTHER_SPACE}"
LETTER = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# A text can be cut before white space that starts with a space or line break, and behind every word of letters: neither
# tokenizer has tokens that reach over these places.
PART = re.compile(rf"[{SPACE}]*[{LETTER}]++(?!\w)|[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
REACHES_OVER = re.compile(rf"[^{SPACE}][ \n]|[{LETTER}]\W|.\n|\n.", re.DOTALL)
FREQUENT = 10_000  # pairs with at least one in so many links are looked up without a shuffle; there can't be more of them


class Aligner(dict):
    """From a part of a text to its alignment; recent short parts are kept.

    An alignment is (tokens of A, tokens of B, groups as text, their number, ids of A that tell the id of B, other linked
    pairs as ``id of A << 32 | id of B``), or None if the tokens of A or B don't give back the part.
    """

    MOST, LONGEST = 200_000, 100

    def __init__(self, byte_vocabulary: str, piece_model: str) -> None:
        import sentencepiece

        super().__init__()
        encoding = load_encoding(byte_vocabulary)
        self.encode_a = encoding.encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        # this tokenizer puts a space before a text; with a line break behind it, the space is a token of its own
        self.encode_b = lambda part: pieces.encode("\n" + part, num_threads=1)[2:]
        if any(REACHES_OVER.search(pieces.id_to_piece(i).replace("▁", " ")) for i in range(pieces.get_piece_size())
               if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))):
            raise ValueError(f"{piece_model}: a piece reaches over a place where texts are cut")
        self.bytes_b = [self._piece_bytes(pieces, i) for i in range(pieces.get_piece_size())]
        same = {piece: i for i, piece in reversed(list(enumerate(self.bytes_b))) if piece}
        self.bytes_a, self.same = [], []
        for i in range(encoding.n_vocab):
            try:
                token = encoding.decode_single_token_bytes(i)
            except KeyError:  # an id without bytes, for a special token
                token = b""
            self.bytes_a.append(token)
            self.same.append(same.get(token, -1))

    @staticmethod
    def _piece_bytes(pieces, i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def __missing__(self, part: str) -> tuple | None:
        found = self.align(part)
        if len(part) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[part] = found
        return found

    def align(self, part: str) -> tuple | None:
        a = self.encode_a(part)
        b = self.encode_b(part)
        bytes_a, bytes_b = self.bytes_a, self.bytes_b
        whole = part.encode()
        if b"".join([bytes_a[i] for i in a]) != whole or b"".join([bytes_b[i] for i in b]) != whole:
            return None
        if len(a) == len(b) == 1 and self.same[a[0]] == b[0]:
            return 1, 1, f"{a[0]}|{b[0]}", 1, (a[0],), ()
        groups, alike, pairs = [], [], []
        first_a = first_b = next_b = end_a = end_b = 0
        for next_a, token in enumerate(a, 1):
            end_a += len(bytes_a[token])
            while end_b < end_a:
                end_b += len(bytes_b[b[next_b]])
                next_b += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[first_a:next_a]))}|{','.join(map(str, b[first_b:next_b]))}")
                if next_a - first_a == next_b - first_b == 1 and self.same[token] == b[first_b]:
                    alike.append(token)
                else:
                    pairs.append(token << 32 | b[next_b - 1])
                first_a, first_b = next_a, next_b
        return len(a), len(b), ";".join(groups), len(groups), tuple(alike), tuple(pairs)

    def document(self, text: str | None) -> tuple:
        """(tokens of A, tokens of B, groups, hash of the groups, ids of A that tell B's and their times, pairs and times)."""
        parts = list(map(self.__getitem__, PART.findall(" " + text))) if text else []
        if not parts or None in parts:
            return 0, 0, 0, "", [], [], [], []
        digest = hashlib.sha256(";".join(map(itemgetter(2), parts)).encode()).hexdigest()
        alike = Counter(chain.from_iterable(map(itemgetter(4), parts)))
        pairs = Counter(chain.from_iterable(map(itemgetter(5), parts)))
        return (*(sum(map(itemgetter(i), parts)) for i in (0, 1, 3)), digest,
                list(alike), list(alike.values()), list(pairs), list(pairs.values()))


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "alike array<int>, alike_times array<long>, pairs array<long>, pairs_times array<long>")


def _aligned(byte_vocabulary: str, piece_model: str):
    kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32())] + [pa.list_(pa.int64())] * 3
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary, piece_model)
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                columns = zip(*map(aligner.document, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds[1:]))], names)
    return align


def _count_alike(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, batch.column("alike").flatten().to_numpy(), batch.column("alike_times").flatten().to_numpy())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["a", "links"])
    return count


def _score_alike(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, best = shared.value
        for batch in batches:
            ids, times = batch.column("alike").flatten().to_numpy(), batch.column("alike_times").flatten().to_numpy()
            ends = np.cumsum([0, *batch.column("alike").value_lengths().to_pylist()])
            sums = [np.concatenate([[0], np.cumsum(times * of[ids])])[ends] for of in (best.astype(np.int64), links)]
            kept = batch.select(["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(np.diff(s)) for s in sums)],
                                             [*kept.schema.names, "alike_best", "alike_sum"])
    return score


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B) in every text.

    ``docs`` has ``doc_id`` and ``text``. B puts a space before a text, so A gets one too. A link is a pair of an A and a B
    token that end at the same byte; every group has exactly one. Returns for each row ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to a B token's most frequent partner in the corpus, ties
    included), ``count_sum`` (how often the corpus has each link's pair, summed) and ``groups_sha256``, a hash of all
    groups as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that A's or B's tokens don't give back exactly, have zeros and an empty hash. Texts are
    tokenized whole, however long. Repeated rows and null ids count and return like any row, an empty table gives an empty
    result, and other columns are ignored. Every executor must have both files.
    """
    spark = docs.sparkSession
    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_aligned(byte_vocabulary, piece_model), ALIGNED)
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    same = np.array(Aligner(byte_vocabulary, piece_model).same)
    links = np.zeros(len(same), np.int64)
    counted = aligned.select("alike", "alike_times").mapInArrow(_count_alike(len(same)), "a long, links long")
    for r in counted.groupBy("a").agg(F.sum("links").alias("links")).collect():  # at most the vocabulary
        links[r["a"]] = r["links"]

    in_rows = aligned.select("row", F.explode(F.arrays_zip("pairs", "pairs_times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.pairs_times").alias("times"))
    pairs = materialize(in_rows.groupBy("pair").agg(F.sum("times").alias("links")), "linked-pairs")
    pairs = pairs.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    highest = np.zeros(same.max() + 2, np.int64)  # by id of B; the last place is for A's tokens that B doesn't have
    np.maximum.at(highest, same, links)
    top = {i: int(n) for i, n in enumerate(highest[:-1]) if n}
    for r in pairs.groupBy("b").agg(F.max("links").alias("links")).collect():  # at most the vocabulary
        top[r["b"]] = max(top.get(r["b"], 0), r["links"])
    best = np.array([n > 0 and n == top[b] for b, n in zip(same.tolist(), links.tolist())])
    scored = aligned.mapInArrow(_score_alike(spark.sparkContext.broadcast((links, best))),
                                "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, alike_best long, alike_sum long")

    tops = spark.createDataFrame(list(top.items()), "b long, top long")
    pairs = pairs.join(F.broadcast(tops), "b").select("pair", "links", (F.col("links") == F.col("top")).cast("long").alias("best"))
    least = (pairs.agg(F.sum("links")).first()[0] or 0) / FREQUENT
    frequent, rare = F.broadcast(pairs.where(F.col("links") >= least)), pairs.where(F.col("links") < least)
    found = in_rows.join(frequent, "pair").unionByName(in_rows.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums = found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("pairs_best"),
                                    F.sum(F.col("times") * F.col("links")).alias("pairs_sum"))
    both = lambda name: F.col(f"alike_{name}") + F.coalesce(F.col(f"pairs_{name}"), F.lit(0))
    return scored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), both("best").alias("n_best"),
        both("sum").alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Align two public tokenizers, from the folder that TOKENIZER_DIR names, over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{base}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
