"""Word splitting and shingle hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_count
from xxhash import xxh3_64_intdigest

from tradewind.llm.tasks import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The base must be odd to be invertible modulo 2**64; this is the 64-bit golden ratio constant.
_HASH_BASE = 0x9E3779B97F4A7C15


def word_count(text: str = "text") -> Column:
    return regexp_count(col(text).cast("string"), lit(WORD_PATTERN))


def find_word_bounds(text: bytes) -> np.ndarray:
    """Return the ``[start, end)`` byte offsets of each word."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    return np.flatnonzero(
        np.diff((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    ).reshape(-1, 2)


class HashedWords:
    """Concatenated word hashes for a batch of UTF-8 texts, with ASCII letters lowercased.

    Attributes:
        hashes: a 64-bit hash of each word.
        text_offsets: the start offset of each text in ``hashes``, plus a final end offset.
        line_offsets: the equivalent offsets for each line across all texts.
    """

    def __init__(self, texts: pa.Array):
        hashes, line_ends, text_ends = [], [0], [0]
        for text in texts.to_pylist():
            for line in text.lower().split(b"\n"):
                hashes += map(xxh3_64_intdigest, line.split())
                line_ends.append(len(hashes))
            text_ends.append(len(hashes))
        self.hashes = np.array(hashes, np.uint64)
        self.text_offsets = np.array(text_ends)
        self.line_offsets = np.array(line_ends)
        self._sums = lengths_to_offsets(
            (self.hashes * self._powers(_HASH_BASE)).view(np.int64)
        ).view(np.uint64)
        self._inverse_powers = self._powers(pow(_HASH_BASE, -1, 2**64))

    def shingles(self, shingle_size: int) -> np.ndarray:
        """Return the rolling hash of every window of ``shingle_size`` words. Windows may cross text boundaries."""
        window_sums = self._sums[shingle_size:] - self._sums[:-shingle_size]
        return (window_sums * self._inverse_powers[: len(window_sums)]).view(np.int64)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.text_offsets, positions, side="right") - 1

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))
