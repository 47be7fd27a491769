"""Words of whole texts inside Arrow tasks: splitting, stable 64-bit ids and shingles.

Texts arrive as UTF-8 bytes, because bytes split and lower-case several times faster than strings do and
touch ASCII letters only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_ROWS = 128  # texts held as Python objects at a time


# ASCII letters and digits and everything outside ASCII make words; A-Z are lower-cased.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class WordIds(dict):
    """A cache from word to its id: the same id in every task and on every machine."""

    MOST = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in slices of few rows, each with its texts; a null text is empty."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        part = batch.slice(start, SLICE_ROWS)
        yield part, [text or b"" for text in part.column(column).to_pylist()]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def gram_ids(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit id for each run of ``size`` words."""
    count = max(0, len(ids) - size + 1)
    h = np.full(count, size, np.uint64)
    for i in range(size):
        h = _mixed(h ^ ids[i:i + count])
    return h


def shingles(ids: np.ndarray, size: int) -> np.ndarray:
    """The ids of the distinct ``size``-word shingles, sorted; fewer words make one shingle."""
    return np.unique(gram_ids(ids, min(size, len(ids)))) if len(ids) else ids
