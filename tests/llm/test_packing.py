"""Packed pieces put together again, and the packing itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.packing import SEQUENCE_TOKENS, PartTokenizer, pack, plan_packs


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole(vocabulary):
    """Tokenizes texts in one go."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> PartTokenizer:
    return PartTokenizer(vocabulary)


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from([*"ab' s\n\t\r1²3.,)é×ßж_  ́語<|>", "<|endoftext|>"]), max_size=25))
def test_cutting_a_text_does_not_change_its_tokens(tokenizer, whole, parts):
    assert tokenizer.ids("".join(parts)) == whole("".join(parts))


def test_pieces_give_back_every_document(spark, vocabulary, whole):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["word", "über", "of", "42,"]) for _ in range(rng.choice([1, 5, 300, 900, 5000]))) for _ in range(60)]
    texts += [None, "", "<|endoftext|>", texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack(docs, vocabulary).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for doc_id, text in enumerate(texts):
        ids = whole(text or "") + np.array([1], "<u4").tobytes()
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids) // 4)
            assert r["ids_crc32"] == zlib.crc32(ids[4 * at:4 * (at + r["length"])])
            at += r["length"]
        assert at == len(ids) // 4
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= SEQUENCE_TOKENS
    assert pack(spark.createDataFrame([], docs.schema), vocabulary).count() == 0


@settings(max_examples=200, deadline=None)
@given(histogram=st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
def test_plan_covers_every_rank_once_within_the_room(histogram):
    ranks, filled = defaultdict(list), defaultdict(list)
    for length, start, end, first, packs, offset in plan_packs(histogram, 64):
        ranks[length] += range(start, end)
        for turn in range(end - start):
            filled[first + turn % packs].append((offset + turn // packs * length, length))
    assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in histogram.items()}
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_little_padding():
    rng = random.Random(1)
    histogram = defaultdict(int)
    for _ in range(20_000):
        histogram[min(2048, int(rng.lognormvariate(6.3, 1)) + 1)] += 1
    packs = max(first + n for _, _, _, first, n, _ in plan_packs(histogram))
    assert sum(length * n for length, n in histogram.items()) > 0.99 * 2048 * packs
