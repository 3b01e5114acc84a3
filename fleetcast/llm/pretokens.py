"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The pieces are those of the usual split pattern of such vocabularies:
contractions, letters, digits or other characters with one space before them,
and white space.  No regular expression runs.  Every character becomes a symbol
by its class and its neighbours; a symbol is a function from the state of the
current piece to the next state.  Functions compose associatively, so blocks of
characters are reduced to one function each, side by side, these are chained,
and every block then starts from its right state.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np

from fleetcast.llm import words as W

LETTER, DIGIT, OTHER, SPACE = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols; an apostrophe is one of SHORT or LONG if the one or two letters of a contraction follow it.
_LETTER, _DIGIT, _OTHER, _SHORT, _LONG, _RUN, _PREFIX, _ALONE = range(8)
# States: what the current piece can still take.
_NOTHING, _LETTERS, _DIGITS, _OTHERS, _SPACES, _ANY, _ONE, _TWO = range(8)
_BEGINS = [_LETTERS, _DIGITS, _OTHERS, _ONE, _TWO, _SPACES, _ANY, _NOTHING]
_JOINS = {
    (_LETTERS, _LETTER): _LETTERS,
    (_DIGITS, _DIGIT): _DIGITS,
    (_SPACES, _RUN): _SPACES,
    (_ANY, _LETTER): _LETTERS,
    (_ANY, _DIGIT): _DIGITS,
    (_ONE, _LETTER): _NOTHING,
    (_TWO, _LETTER): _ONE,
} | {(state, symbol): _OTHERS for state in (_OTHERS, _ANY) for symbol in (_OTHER, _SHORT, _LONG)}
_BLOCK = 64


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; next state and whether a piece begins, by 16 * state + symbol (+ 8 at a text's start)."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            classes[point] = LETTER if kind == "L" else DIGIT
    classes[WHITE_SPACE] = SPACE
    after, begins = np.zeros(128, np.uint8), np.ones(128, bool)
    for state in range(8):
        for symbol in range(8):
            joined = _JOINS.get((state, symbol))
            after[16 * state + symbol] = _BEGINS[symbol] if joined is None else joined
            begins[16 * state + symbol] = joined is None
            after[16 * state + symbol + 8] = _BEGINS[symbol]
    return classes, after, begins


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each character; `first` marks the first one of each text."""
    classes, _, _ = _tables()
    kind = classes[points]
    last = np.ones(len(points), bool)
    last[:-1] = first[1:]
    spaced = kind == SPACE
    before_space = np.ones(len(points), bool)
    before_space[:-1] = spaced[1:]
    symbols = kind.copy()
    symbols[spaced] = np.where((before_space | last)[spaced], _RUN, np.where(points[spaced] == 0x20, _PREFIX, _ALONE))
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        padded = np.concatenate([points, [0, 0]])
        ends = np.concatenate([first, [True, True]])
        one, two = np.where(ends[quotes + 1], 0, padded[quotes + 1]), np.where(ends[quotes + 1] | ends[quotes + 2], 0, padded[quotes + 2])
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
        for a, b in ("re", "ve", "ll"):
            symbols[quotes[(one == ord(a)) & (two == ord(b))]] = _LONG
    return symbols + 8 * first


def _states(symbols: np.ndarray, start: int = _NOTHING) -> np.ndarray:
    """The state before each symbol, by composing transition functions in blocks."""
    _, after, _ = _tables()
    rows = -(-len(symbols) // _BLOCK)
    grid = np.zeros(rows * _BLOCK, np.uint8)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, _BLOCK).T)
    reached = np.repeat(np.arange(8, dtype=np.uint8)[:, None], rows, axis=1)
    for column in grid:
        reached = after[(reached << 4) | column]
    state, starts = start, np.empty(rows, np.uint8)
    for row, function in enumerate(reached.T.tolist()):
        starts[row] = state
        state = function[state]
    before = np.empty_like(grid)
    for k, column in enumerate(grid):
        before[k] = starts
        starts = after[(starts << 4) | column]
    return before.T.ravel()[: len(symbols)]


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece of the texts starts, in bytes, in ascending order; no piece spans two texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero(W.code_points(data)) if len(points) < len(data) else None
    edges = np.unique(offsets[:-1][np.diff(offsets) > 0])
    first = np.zeros(len(points), bool)
    first[edges if at is None else np.searchsorted(at, edges)] = True
    symbols = _symbols(points, first)
    begins = np.flatnonzero(_tables()[2][(_states(symbols) << 4) | symbols])
    return begins if at is None else at[begins]


class Lookup:
    """A growing map from 64-bit hashes to small integers that looks up whole arrays (open addressing)."""

    def __init__(self, bits: int):
        self.keys, self.values, self.shift, self.size = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32), np.uint64(64 - bits), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, -1 where there is none."""
        found, at = np.full(len(hashes), -1, np.int32), np.arange(len(hashes))
        slots = (hashes >> self.shift).astype(np.int64)
        while len(at):
            keys = self.keys[slots]
            hit = keys == hashes
            found[at[hit]] = self.values[slots[hit]]
            on = ~hit & (keys != 0)
            at, hashes, slots = at[on], hashes[on], (slots[on] + 1) % len(self.keys)
        return found

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Add hashes that are new and differ from each other."""
        self.size += len(hashes)
        slots = (hashes >> self.shift).astype(np.int64)
        while len(hashes):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[free]
            mine = free & (self.keys[slots] == hashes)
            self.values[slots[mine]] = values[mine]
            hashes, values, slots = hashes[~mine], values[~mine], (slots[~mine] + 1) % len(self.keys)


class PieceIds:
    """The token ids of each piece seen so far; only new pieces are encoded.

    `encode` gets the bytes, starts and ends of new pieces and returns all their
    ids end to end and how many each has.  When the cache is full it starts
    anew, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], bits: int = 21):
        self.encode, self.bits = encode, bits
        self._empty()

    def _empty(self) -> None:
        self.lookup = Lookup(self.bits)
        self.ids, self.starts, self.used = np.zeros(1 << 16, np.int32), np.zeros((1 << self.bits) + 1, np.int64), 0

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        ids, counts = self.encode(data, starts, ends)
        size = self.lookup.size
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(self.ids) + len(ids), np.int32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[size + 1 : size + len(counts) + 1] = self.used + np.cumsum(counts)
        self.used += len(ids)
        self.lookup.add(hashes, np.arange(size, size + len(hashes), dtype=np.int32))

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where those of each text start."""
        starts = pieces(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = W.span_hashes(data, starts, ends)
        hashes[hashes == 0] = 1
        found = self.lookup.find(hashes)
        if (found < 0).any():
            new, at = np.unique(hashes[found < 0], return_index=True)
            if self.lookup.size + len(new) > len(self.lookup.keys) // 2:
                self._empty()
                new, at = np.unique(hashes, return_index=True)
                while len(new) > len(self.lookup.keys) // 2:
                    self.bits += 1
                    self._empty()
            else:
                at = np.flatnonzero(found < 0)[at]
            self._learn(data, starts[at], ends[at], new)
            found = self.lookup.find(hashes)
        first, counts = self.starts[found], self.starts[found + 1] - self.starts[found]
        totals = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(first - totals[:-1], counts) + np.arange(totals[-1])]
        return ids, totals[np.searchsorted(starts, offsets)]
