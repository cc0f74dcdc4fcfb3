"""Words of Arrow text columns as numpy arrays.

Texts are handled in blocks of UTF-8 bytes, so a batch of any size needs a
bounded amount of memory beside its own bytes (a single text larger than a
block forms a block alone).  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

# Byte to lower-case byte; only A-Z change, as in ASCII lower-casing.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Word characters: ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Word characters: everything but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _SHIFT)) * _K2
    h = (h ^ (h >> _SHIFT)) * _K2
    return h ^ (h >> _SHIFT)


@dataclass
class Words:
    """Words of one block: byte ranges, and ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, read eight at a time."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray((len(self.data),), dtype="<u8", buffer=padded, strides=(1,))
        left = self.end - self.start
        out = mix((left.astype(np.uint64) * _K1) ^ (eight[self.start] & _MASKS[np.minimum(left, 8)]))
        more, at = np.flatnonzero(left > 8), 8
        while len(more):
            chunk = eight[self.start[more] + at] & _MASKS[np.minimum(left[more] - at, 8)]
            out[more] = mix(out[more] * _K1 ^ chunk)
            at += 8
            more = more[left[more] > at]
        return out


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets): text i of the block is ``bytes[offsets[i]:offsets[i + 1]]``."""
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Longest runs of word bytes; a run never spans two texts."""
    inside = is_word[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def column_words(column: pa.Array, is_word: np.ndarray, lower: bool = False,
                 block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, Words]]:
    """Yield (first row, offsets, words) for each block of a text column."""
    for row, data, offsets in text_blocks(column, block_bytes):
        yield row, offsets, split_words(LOWER[data] if lower else data, offsets, is_word)


def code_points_before(data: np.ndarray) -> np.ndarray:
    """Number of code points that begin before each byte position of one text (length + 1 values)."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
