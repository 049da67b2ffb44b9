"""The file format of one token shard: a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Tokens are encoded as their frequency rank. Bit plane 0 stores the most significant bit of each code;
each later plane stores the next bit, after a stable partition of the codes by the previous bit. Planes
are compressed in blocks, and a rank directory stores the number of 1 bits before each block. Rank and
select therefore read a single block, and locating or counting a token takes one such query per plane.

All numbers are little-endian. The file layout is:

    header        magic, then the token, distinct token and document counts (3 x uint64)
    alphabet      the token id for each code (uint32)
    documents     document ids (int64), then their token offsets (int64, plus a final end offset)
    directory     per plane, the number of 1 bits before each block, then the total (int64)
    frame offsets the byte offset of each frame, plus a final end offset (int64)
    frames        one zstandard frame per block, plane by plane
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from tradewind.llm.tasks import lengths_to_offsets

BLOCK_BITS = 2**16

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8s3Q")


def serialize_shard(
    tokens: np.ndarray, doc_ids: np.ndarray, doc_offsets: np.ndarray
) -> Iterator[bytes]:
    """Yield the serialized shard as byte chunks. ``tokens`` must not be empty."""
    blocks = [
        slice(start, start + BLOCK_BITS) for start in range(0, len(tokens), BLOCK_BITS)
    ]
    token_to_code = np.zeros(int(tokens.max()) + 1, tokens.dtype)
    counts = sum(
        np.bincount(tokens[block], minlength=len(token_to_code)) for block in blocks
    )
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code[alphabet] = np.arange(len(alphabet))

    codes = token_to_code[tokens]
    rank_directory = []
    frames = []
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    for shift in reversed(range(_planes(len(alphabet)))):
        zeros, ones = [], []
        for block in blocks:
            bits = codes[block] & (1 << shift) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zeros.append(codes[block].compress(~bits))
            ones.append(codes[block].compress(bits))
        rank_directory.append(lengths_to_offsets([len(chunk) for chunk in ones]))
        np.concatenate(zeros + ones, out=codes)

    yield _HEADER.pack(_MAGIC, len(tokens), len(alphabet), len(doc_ids))
    yield alphabet.astype("<u4").tobytes()
    for table in (
        doc_ids,
        doc_offsets,
        *rank_directory,
        lengths_to_offsets([len(frame) for frame in frames]),
    ):
        yield table.astype("<i8").tobytes()
    yield b"".join(frames)


class WaveletMatrix:
    """Reader for one shard. Only the lookup tables are kept in memory; blocks are read on demand."""

    def __init__(self, file: pa.NativeFile):
        def read_array(dtype: str, size: int) -> np.ndarray:
            return np.frombuffer(file.read(size * np.dtype(dtype).itemsize), dtype)

        magic, self.length, alphabet_size, num_docs = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("this is not a wavelet shard")
        self._planes, self._blocks = _planes(alphabet_size), -(
            -self.length // BLOCK_BITS
        )
        self._alphabet = read_array("<u4", alphabet_size)
        self.doc_ids = read_array("<i8", num_docs)
        self.doc_offsets = read_array("<i8", num_docs + 1)
        ones = read_array("<i8", self._planes * (self._blocks + 1)).reshape(
            self._planes, -1
        )
        self._before = np.stack(
            [
                np.minimum(np.arange(self._blocks + 1) * BLOCK_BITS, self.length)
                - ones,
                ones,
            ]
        )
        self._frames = read_array("<i8", self._planes * self._blocks + 1) + file.tell()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._ones_before(plane, np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros(plane) + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count a token's occurrences in ``[start, end)``, which defaults to the whole shard."""
        lower, upper = self._descend(token, start, self.length if end is None else end)
        return upper - lower

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.length))
        for plane in reversed(range(self._planes if len(positions) else 0)):
            bit = int(positions[0] >= self._zeros(plane))
            positions = self._select(plane, bit, positions - bit * self._zeros(plane))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all tokens by reversing the stable partitions from the last plane to the first."""
        codes, merged = np.zeros(
            (2, self.length), np.min_scalar_type(2**self._planes - 1)
        )
        for plane in reversed(range(self._planes)):
            zeros, ones = np.split(codes, [self._zeros(plane)])
            ones |= 1 << (self._planes - 1 - plane)
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                target = merged[block * BLOCK_BITS :]
                target[np.flatnonzero(~bits)] = zeros[
                    slice(*self._before[0, plane, block : block + 2])
                ]
                target[np.flatnonzero(bits)] = ones[
                    slice(*self._before[1, plane, block : block + 2])
                ]
            codes, merged = merged, codes
        return self._alphabet[codes]

    def _descend(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Map ``[start, end)`` through every plane to the contiguous range of the token's occurrences in it."""
        (codes,) = np.nonzero(self._alphabet == token)
        if not len(codes):
            return 0, 0
        bounds = np.array([start, end])
        for plane in range(self._planes):
            ranks = self._ones_before(plane, bounds)
            bounds = (
                self._zeros(plane) + ranks
                if codes[0] >> (self._planes - 1 - plane) & 1
                else bounds - ranks
            )
        return int(bounds[0]), int(bounds[1])

    def _ones_before(self, plane: int, positions: np.ndarray) -> np.ndarray:
        blocks = np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ranks = self._before[1, plane, blocks]
        for block in np.unique(blocks):
            in_block = blocks == block
            set_bit_offsets = np.flatnonzero(self._bits(plane, block))
            ranks[in_block] += np.searchsorted(
                set_bit_offsets, positions[in_block] - block * BLOCK_BITS
            )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each rank. ``ranks`` must be sorted ascending."""
        block_start_ranks = self._before[bit, plane]
        ranks_by_block = np.split(
            ranks, np.searchsorted(ranks, block_start_ranks[1:-1])
        )
        return np.concatenate(
            [
                np.flatnonzero(self._bits(plane, block) == bit)[
                    query_ranks - block_start_ranks[block]
                ]
                + block * BLOCK_BITS
                for block, query_ranks in enumerate(ranks_by_block)
                if len(query_ranks)
            ]
        )

    def _zeros(self, plane: int) -> int:
        return self._before[0, plane, -1]

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._frames[plane * self._blocks + block :][:2]
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed, count=min(BLOCK_BITS, self.length - block * BLOCK_BITS)
        ).view(bool)


def _planes(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())
