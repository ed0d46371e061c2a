"""Vectorised word splitting and hashing over the UTF-8 bytes of many texts at once.

The Arrow-batched operators of this package read texts as one byte buffer plus
offsets, so that splitting and hashing cost a few numpy passes per buffer and
no Python object per word. Buffers are cut to ``SLICE_BYTES`` so that a worker
holds little beyond the Arrow batch it was given; a longer text gets a buffer
of its own and is still processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

# Odd multipliers of the polynomial hashes (modulo 2**64).
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_table(members) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


NON_SPACE = ~byte_table(SPACE_BYTES)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Texts:
    """Texts as one buffer: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte ranges of all words, in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The column's texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(whole[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows whose texts fill at most ``size`` bytes (one row at least)."""
    for batch in batches:
        texts = texts_of(batch.column(text))
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(texts.offsets, texts.offsets[row] + size, "right")) - 1
            end = min(max(end, row + 1), len(texts))
            at = texts.offsets[row:end + 1]
            yield batch.slice(row, end - row), Texts(texts.data[at[0]:at[-1]], at - at[0])
            row = end


def split_words(texts: Texts, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[texts.data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A word does not run on from one text into the next.
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i <= n``."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, SLICE_BYTES // 4)

        def table(b: int) -> np.ndarray:
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        have = table(base), table(pow(base, -1, 1 << 64))
        if size <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each range of values, independent of where it stands."""
    powers, inverse = power_tables(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hashes(data.astype(np.uint64) + np.uint64(1), words.starts, words.ends, BYTE_BASE + 2 * seed)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes; windows may span two texts."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size, WORD_BASE + 2 * seed)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Mask over window starts: true where ``size`` words stand in one text."""
    n = int(first[-1])
    valid = np.zeros(max(0, n - size + 1), dtype=bool)
    marks = np.zeros(n + 2, np.int32)
    long = first[1:] - first[:-1] >= size
    np.add.at(marks, first[:-1][long], 1)
    np.add.at(marks, first[1:][long] - size + 1, -1)
    valid[:] = np.cumsum(marks)[:len(valid)] > 0
    return valid
