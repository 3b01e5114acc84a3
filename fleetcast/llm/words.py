"""Whole Arrow columns of text as byte, word and shingle arrays.

Words are runs of bytes other than the six ASCII white-space characters.  All
functions work on many texts at once: `data` holds their UTF-8 bytes end to
end and text i lies at `data[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PRIME = _U64(2**31 - 1)
_BASES = (1_380_294_721, 742_938_285)
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of `column`, or one row.

    What a task holds beside its input is then in proportion to the larger of
    `limit` and the longest text, whatever number of rows Spark puts in a batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
        # Workers live on between tasks; what Arrow no longer uses goes back to the machine.
        pa.default_memory_pool().release_unused()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def code_points(data: np.ndarray) -> np.ndarray:
    """True at the first byte of each character."""
    return (data & 0xC0) != 0x80


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def _powers_of(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo the prime."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table, factor = np.ones(1, np.uint64), base
        while len(table) < max(size, SLICE_BYTES + 1):
            table, factor = np.concatenate([table, table * _U64(factor) % _PRIME]), factor * factor % int(_PRIME)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes give equal hashes wherever they stand.

    Two polynomials over a prime field; modulo a power of two, regular texts such
    as the Thue-Morse sequence and its complement would collide.
    """
    found, values = (ends - starts).astype(np.uint64), data.astype(np.uint64) + _U64(1)
    for base in _BASES:
        terms = values * _powers_of(base, len(data) + 1)[:-1]
        # 2**31 is 1 modulo the prime, so the high bits may be added to the low ones; sums then stay below 2**64.
        terms = (terms & _PRIME) + (terms >> _U64(31))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        value = (sums[ends] - sums[starts]) % _PRIME * _powers_of(pow(base, -1, int(_PRIME)), len(data) + 1)[starts] % _PRIME
        found = mixed(found * _U64(_BASE) + value)
    return found


@dataclass
class Words:
    """All words of some texts: byte spans, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= edge[1:-1] | ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= edge[1:-1] | ~inside[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of each run of `size` neighbouring words, whichever texts they stand in."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _U64(_BASE) + hashes[k : k + count]
    return mixed(total)


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of each shingle of `size` words; a shorter text is one shingle."""
    counts = np.diff(found.offsets)
    inside = np.maximum(counts - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), inside)
    first = np.repeat(found.offsets[:-1] - (np.cumsum(inside) - inside), inside) + np.arange(len(texts))
    hashes = window_hashes(found.hashes, size)[first] if len(first) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return texts, hashes
    whole = [int(window_hashes(found.hashes[found.offsets[i] : found.offsets[i + 1]], counts[i])[0]) for i in short]
    return np.concatenate([texts, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
