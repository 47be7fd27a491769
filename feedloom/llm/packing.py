"""Pack tokenized documents into training sequences of a fixed length, with almost no padding.

Only the number of pieces of each length matters for a good packing. Shortest-pack-first places the lengths
in one histogram, longest first, each into the packs with the most room left, and keeps packs of equal
content as one pattern with a count. The patterns say which ranks of each length go where, so the pieces find
their sequence by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SLICES = 1024  # parts in which the pieces of one length are ranked

# A text can be cut before every run of spaces and newlines and behind every word of letters without changing
# its tokens, because the tokenizer's own split never joins what is left with what is right of these places. The
# first doesn't hold next to other white space.
PART = re.compile(r"[ \n]*[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?!\w)|[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[\t\r\v\f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, or else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(vocabulary: str):
    """The vocabulary file of a byte-level BPE tokenizer as a tiktoken encoding, which gives the same ids faster.

    Its merges are ranked by the ids they produce; a file in another order is refused.
    """
    import tiktoken

    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{vocabulary}: ids don't follow the order of the merges")
    byte = {letter: b for b, letter in byte_letters().items()}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token)}
    special = {token: i for token, i in model["vocab"].items() if token.startswith("<|") and token.endswith("|>")}
    for token in special:
        ranks.pop(token.encode(), None)  # in a text, it is ordinary text
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class PartTokenizer(dict):
    """Token ids of texts, as little-endian 32-bit numbers; those of recent words are kept."""

    MOST = 500_000

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.encode = load_encoding(vocabulary).encode_ordinary
        with open(vocabulary, encoding="utf-8") as file:
            self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.load(file)["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        self[part] = ids = array("I", self.encode(part)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """The text's ids; where it has a special token's string, that token's id."""
        out, at = [], 0
        for found in self.special_text.finditer(text):
            out += self._ordinary(text[at:found.start()]), self.special[found[0]]
            at = found.end()
        return b"".join([*out, self._ordinary(text[at:])])

    def _ordinary(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, [text] if OTHER_SPACE.search(text) else PART.findall(text)))


def _cutter(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = PartTokenizer(vocabulary), array("I", [END_OF_DOCUMENT]).tobytes()
        width = 4 * SEQUENCE_TOKENS
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = tokenizer.ids(text or "") + end
                    for at in range(0, len(ids), width):
                        piece = ids[at:at + width]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Shortest-pack-first packing of ``histogram`` (pieces by length).

    Returns rows (length, from_rank, to_rank, first_sequence, packs, offset): the pieces of a length whose rank is
    in the range go into ``packs`` sequences from ``first_sequence`` on, one in each and then, if there are more
    pieces than packs, another right behind it.
    """
    # packs by room left: [how many, ((length, times), ...)]
    open_packs: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, room = histogram[length], size - 1
        while left:
            while room >= length and not open_packs[room]:
                room -= 1
            if room < length:  # new packs, each with as many of these pieces as fit
                times = min(size // length, left)
                packs, left = divmod(left, times)
                open_packs[size - times * length].append((packs, ((length, times),)))
                continue
            packs, content = open_packs[room].pop()
            used = min(packs, left)
            if packs > used:
                open_packs[room].append((packs - used, content))
            open_packs[room - length].append((used, (*content, (length, 1))))
            left -= used
    plan, sequence, rank = [], 0, defaultdict(int)
    for room in sorted(open_packs):
        for packs, content in open_packs[room]:
            offset = 0
            for length, times in content:
                plan.append((length, rank[length], rank[length] + packs * times, sequence, packs, offset))
                rank[length] += packs * times
                offset += length * times
            sequence += packs
    return plan


def pack(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Cut and pack ``docs`` (``doc_id``, ``text``) into sequences of at most 2,048 tokens.

    Every document is tokenized whole and closed with id 1; a null text is an empty one. A special token's string in a text
    gives that token. Documents longer than a
    sequence are cut into full sequences and a rest. Returns a row for each piece: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece starts in its sequence; pieces lie side by side from 0). Repeated
    rows are packed each, an empty table gives no pieces, and other columns are ignored. ``vocabulary`` is the
    path of a byte-level BPE tokenizer file that every executor can open.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_cutter(vocabulary), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = materialize(pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SLICES))), "pieces")
    slices = pieces.groupBy("length", "slice").agg(F.count("*").alias("pieces"))
    histogram = {r["length"]: r["n"] for r in slices.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_packs(histogram), "length long, from_rank long, to_rank long, first_sequence long, packs long, offset long")

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("length", "slice", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first_rank"))
    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "start")
    ranked = pieces.withColumn("place", F.row_number().over(in_slice) - 1).join(starts, ["length", "slice"])
    ranked = ranked.withColumn("rank", F.col("first_rank") + F.col("place"))
    # the plan's size follows from the number of lengths, not from the number of pieces
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= from_rank and rank < to_rank")
    turn = F.col("rank") - F.col("from_rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + turn % F.col("packs")).alias("sequence_id"),
        (F.col("offset") + F.floor(turn / F.col("packs")) * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_for_training(spark, spark.read.parquet(f"{base}/documents.parquet"), base)


def pack_for_training(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the given documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
