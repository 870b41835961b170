"""Vectorised hashing of words and byte windows over Arrow string columns.

Texts arrive in Arrow batches; their UTF-8 bytes are one contiguous buffer, so
the words or windows of thousands of texts are hashed with a handful of numpy
passes instead of a Python loop per word. A hash is a polynomial in the bytes
modulo 2**64, finished by a bit mixer; equal byte strings always hash equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the numpy work arrays take about 40 times as much.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One odd 64-bit value per byte value.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED_VALUES = _BYTE_VALUES[_FOLDED]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2**64."""
    name = "inverse" if inverse else "base"
    if name not in _powers or len(_powers[name]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), _BASE_INVERSE if inverse else _BASE, np.uint64)
        table[0] = 1
        _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers[name][:n]


class Chunk(NamedTuple):
    """Some rows of a batch: their number within it, and their text's bytes."""

    first: int
    rows: int
    data: np.ndarray  # uint8, all texts end to end
    ends: np.ndarray  # int64, rows + 1 boundaries in data


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column in runs of rows of about ``most`` bytes; null counts as empty.
    A longer text makes a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Chunk(first, last - first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words in text order: hash, start and end byte, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # rows + 1 boundaries in the other arrays


def words(chunk: Chunk, separators: np.ndarray = _SPACE) -> Words:
    """Runs of bytes that aren't separators (ASCII white space by default),
    hashed with A-Z folded to a-z."""
    data = chunk.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text's end also ends its last word.
    cuts = chunk.ends[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_FOLDED_VALUES[data] * powers(n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(n + 1, True)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, chunk.ends))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and each row's boundaries in them.
    A row with fewer words, but some, has its whole sequence as one."""
    h = found.hashes
    counts = np.diff(found.rows)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(found.rows[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    left = np.repeat(np.minimum(counts, size), made)
    out = left.astype(np.uint64)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    for k, factor in enumerate(powers(size + 1)[1:]):
        out += np.where(k < left, padded[at + k], np.uint64(0)) * factor
    return mix(out), bounds


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every window of ``size`` bytes of one byte string."""
    n = len(data)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(n + 1, True)[:n - size + 1])
