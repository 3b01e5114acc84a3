"""Periodic runs of words: stretches in which a passage repeats back to back.

A run has a smallest period q: words q apart are the same, and no neighbouring
word extends the stretch with that period kept.  Crawled pages and generated
texts hold them as menus, chants and loops.  Runs are found from a suffix array
of word numbers.  Two suffixes D words apart that agree in exactly D words start
a square (a passage of D words twice) whose next word breaks the period, so each
run has exactly one such square, at its end.  Both suffixes lie below the same
interval of the LCP array, on different sides of a place where it is D; of each
such place only the suffixes of the smaller side are looked at, and the inverse
suffix array tells whether the one D words before or after is on the other side.
Turning the square to the left, word by word, then gives the run's start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm import words as W

RUNS = "array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunSettings:
    """A run counts from `least_words` words and `least_periods` periods on; the latter is 2 or more."""

    least_words: int = 24
    least_periods: int = 3


class SuffixArray:
    """Sorted suffixes of a sequence of numbers, with what they have in common.

    ranks[k] numbers the runs of 2**k items by their order, and equal runs alike.
    """

    def __init__(self, items: np.ndarray):
        self.ranks, size = [np.unique(items, return_inverse=True)[1].astype(np.int32)], len(items)
        while int(self.ranks[-1].max(initial=0)) < size - 1:
            step, last = 1 << (len(self.ranks) - 1), self.ranks[-1]
            following = np.zeros(size, np.int64)
            following[: max(0, size - step)] = last[step:].astype(np.int64) + 1
            self.ranks.append(np.unique(last * np.int64(size + 1) + following, return_inverse=True)[1].astype(np.int32))
        self.place = self.ranks[-1]
        self.order = np.empty(size, np.int64)
        self.order[self.place] = np.arange(size)

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many items the suffixes at a and b share from their start, or share before it."""
        found = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            step, rank = 1 << level, self.ranks[level]
            x, y = (a - found - step, b - found - step) if backwards else (a + found, b + found)
            inside = np.flatnonzero((np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(rank)))
            found[inside[rank[x[inside]] == rank[y[inside]]]] += step
        return found


def _reach(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each place, the next one with a smaller value (or an equal one), or the end."""
    tables = [values]
    while 2 << (len(tables) - 1) <= len(values):
        half = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    at = np.arange(1, len(values) + 1)
    for level in reversed(range(len(tables))):
        going = np.flatnonzero(at + (1 << level) <= len(values))
        least = tables[level][at[going]]
        at[going[least > values[going] if or_equal else least >= values[going]]] += 1 << level
    return at


def last_squares(suffixes: SuffixArray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square of a period up to `longest` that the next item breaks."""
    order, place = suffixes.order, suffixes.place
    depth = np.concatenate([[0], suffixes.common(order[:-1], order[1:])])
    right = _reach(depth, or_equal=False)
    left = len(depth) - 1 - _reach(depth[::-1], or_equal=True)[::-1]
    left = np.maximum(left, 0)
    splits = np.flatnonzero((depth > 0) & (depth <= longest))
    low, high, period = left[splits], right[splits], depth[splits]
    smaller_left = splits - low <= high - splits
    first, other_low = np.where(smaller_left, low, splits), np.where(smaller_left, splits, low)
    size, other_high = np.where(smaller_left, splits - low, high - splits), np.where(smaller_left, high, splits)
    starts, periods = [], []
    # Some splits at a time, so that memory stays in proportion to the text.
    ends = np.cumsum(size)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, int(ends[-1]) if len(ends) else 0, max(len(order), 1 << 16)), side="left"))
    for a, b in zip(cuts, [*cuts[1:], len(splits)]):
        of = np.repeat(np.arange(a, b), size[a:b])
        inner = np.arange(len(of)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])
        suffix, d = order[first[of] + inner], period[of]
        for partner in (suffix + d, suffix - d):
            held = np.flatnonzero((partner >= 0) & (partner < len(order)))
            at = place[partner[held]]
            held = held[(at >= other_low[of[held]]) & (at < other_high[of[held]])]
            starts.append(np.minimum(suffix[held], partner[held]))
            periods.append(d[held])
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def runs(items: np.ndarray, settings: RunSettings = RunSettings()) -> np.ndarray:
    """Start, length and smallest period of each run of a sequence, one row each, by start and period."""
    if len(items) < 2:
        return np.zeros((0, 3), np.int64)
    suffixes = SuffixArray(items)
    start, period = last_squares(suffixes, len(items) // settings.least_periods)
    before = suffixes.common(start, start + period, backwards=True)
    start, length = start - before, before + 2 * period
    long = length >= np.maximum(settings.least_words, settings.least_periods * period)
    found = np.stack([start[long], length[long], period[long]], axis=1)
    # A run of period q also holds squares of 2q, 3q and so on, which give the same stretch.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _may_hold_runs(found: W.Words, settings: RunSettings) -> np.ndarray:
    """Which texts repeat a window as long as the part of the shortest run that recurs one period later."""
    least, periods = settings.least_words, settings.least_periods
    window = min(max(least - q, (periods - 1) * q, 1) for q in range(1, least + 1))
    texts, hashes = W.shingles(found, window)
    order = np.lexsort((hashes, texts))
    same = (texts[order][1:] == texts[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    may = np.zeros(len(found.offsets) - 1, bool)
    may[texts[order][1:][same]] = True
    return may


def _marked(settings: RunSettings) -> Callable:
    """A function for mapInArrow: number of words, runs and collapsed text of each row."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            data, offsets = W.utf8(batch.column("text"))
            found = W.words(data, offsets)
            per_text, texts = [np.zeros((0, 3), np.int64)] * len(batch), []
            for i in np.flatnonzero(_may_hold_runs(found, settings)):
                per_text[i] = runs(found.hashes[found.offsets[i] : found.offsets[i + 1]], settings)
            for i, of_text in enumerate(per_text):
                a, b = found.offsets[i], found.offsets[i + 1]
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, of_text[:, 0] + of_text[:, 2], 1)
                np.add.at(change, of_text[:, 0] + of_text[:, 1], -1)
                kept = a + np.flatnonzero(np.cumsum(change[:-1]) == 0)
                texts.append(b" ".join(data[x:y].tobytes() for x, y in zip(found.starts[kept], found.ends[kept])))
            every = np.concatenate(per_text) if per_text else np.zeros((0, 3), np.int64)
            items = pa.StructArray.from_arrays([pa.array(every[:, k]) for k in range(3)], ["start", "length", "period"])
            ends = np.cumsum([0] + [len(x) for x in per_text])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.offsets).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return marked


def word_runs(documents: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period) and collapsed.

    `documents` needs the columns doc_id and text; others are ignored.  Words are
    numbered from 0 and told apart by their exact bytes.  Runs come by start, then
    period.  `collapsed` keeps the first period of each run: a word goes if any run
    holds it after that run's first period, and the rest is joined by single
    spaces.  Null and empty texts have no words, no runs and an empty collapsed
    text.  Repeated rows give repeated results, and an empty table an empty one.
    A text is worked on whole, in memory in proportion to its length.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_marked(settings), f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Per document: the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The run with the greatest length / period is reported; ties go to the smallest
    start, then period.  Documents without a run have nulls there.
    """
    def order(a, b):
        # Fractions are compared exactly, by cross-multiplication.
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).otherwise(F.signum(F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]))).cast("int")

    found = word_runs(documents, settings)
    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    milli = F.expr("best.length * 1000 div best.period")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
