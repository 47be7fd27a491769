"""Aligned tokens against both tokenizers run over whole texts, with every pair counted one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import token_alignment
from feedloom.llm.packing import byte_letters
from feedloom.llm.token_alignment import Aligner, align_tokens, document_alignment


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def aligner(files) -> Aligner:
    return Aligner(*files)


@pytest.fixture(scope="module")
def whole(files):
    """Groups of a text as lists of ((id, ...) of A, (id, ...) of B), from both tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte = {letter: i for i, letter in byte_letters().items()}

    def groups(text: str | None) -> list[tuple[tuple, tuple]]:
        if not text:
            return []
        encoded = a.encode(" " + text, add_special_tokens=False)
        of_a = [(i, bytes(byte[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]
        if not b"".join(t for _, t in of_a) == b"".join(t for _, t in of_b) == (" " + text).encode():
            return []
        ends = []
        for tokens in (of_a, of_b):
            at, found = 0, {}
            for i, token in tokens:
                at += len(token)
                found[at] = i
            ends.append(found)
        out, last = [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            out.append(tuple(tuple(i for at, i in found.items() if last < at <= end) for found in ends))
            last = end
        return out
    return groups


def _text(groups) -> str:
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab' s\n\t\r1²3.,)é×ßж_\x1c\xa0▁　語🙂<|>"), max_size=25))
def test_parts_align_like_the_whole_text(aligner, whole, text):
    expected = _text(whole(text))
    assert aligner.document(text)[3] == (hashlib.sha256(expected.encode()).hexdigest() if expected else "")


@pytest.mark.parametrize("frequent", [10_000, 3])
def test_counts_equal_those_of_all_links(spark, monkeypatch, files, whole, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = ["The cat sat, uncharacteristically.", "Über den Wolken muss die Freiheit", "  two  spaces \n", None, "", " ", "a▁b",
             "<|endoftext|> <s> </s>", "цена 5 €", "The cat sat, uncharacteristically.", "uncharacteristically " * 3000, "x" * 50_000]
    docs = spark.createDataFrame([(i if i else None, t, "pair", 7) for i, t in enumerate(texts)], "doc_id long, text string, row string, n_a int")
    groups = [whole(t) for t in texts]
    count = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    expected = []
    for i, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        expected.append((i or -1, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(count[x] == best[x[1]] for x in links),
                         sum(count[x] for x in links), hashlib.sha256(_text(g).encode()).hexdigest() if g else ""))
    found = align_tokens(docs, *files)
    assert sorted((r[0] or -1, *r[1:]) for r in found.collect()) == sorted(expected)


def test_empty_table_and_documents(spark, files, odd):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
    rows = document_alignment(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert rows.where("n_links > 0 and n_best = 0 and count_sum < n_links").isEmpty()
