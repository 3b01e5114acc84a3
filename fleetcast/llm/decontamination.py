"""Benchmark passages in documents, verbatim or paraphrased, by latent semantic retrieval.

Words are hashed to buckets and weighed by how rare they are in the whole corpus.
A randomised singular value decomposition of TF-IDF passages of the corpus,
computed on the executors, gives a latent space of few dimensions, in which words
that keep the same company lie close together.  Every document is cut into
overlapping windows, as long as each benchmark passage needs.  A window is a
candidate if its cosine with the passage is high in the latent space, whatever
words it uses, or if it covers enough of the passage's own words, whatever other
words it holds.  Its surroundings are then compared word by word: the longest
common subsequence must cover most of the passage, or half of it together with
the passage's answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm import words as W

# Word bytes: ASCII letters in lower case, punctuation as group.
_FOLDED = W.lower_ascii(np.arange(256, dtype=np.uint8))
_FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


@dataclass(frozen=True)
class Retrieval:
    """Settings of the search.

    `buckets`: hash buckets of words.  `vocabulary`: how many of them, the most
    frequent ones, have a place in the latent space; rarer words keep too little
    company to learn from.  `dimensions`: of that space, which is fitted on all documents,
    cut into passages of `passage_words`.  `cosine`: least cosine there that makes a
    candidate.  `group`: benchmark passages compared at once.  `step`: words between
    the starts of windows.  `coverage`: share of a passage's vector that makes a
    candidate.  `verbatim` and `paraphrase`: shares of a passage's words that make a
    leak, the second with its answer only.
    """

    buckets: int = 1 << 16
    vocabulary: int = 1 << 14
    dimensions: int = 64
    passage_words: int = 64
    cosine: float = 0.8
    group: int = 256
    step: int = 16
    coverage: float = 0.2
    verbatim: float = 0.8
    paraphrase: float = 0.5


@dataclass(frozen=True)
class Passage:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """`vectors` says where words lie, by the `row` of their bucket; row 0, the origin, is for words without a place."""

    row: np.ndarray
    vectors: np.ndarray

    def of(self, buckets: np.ndarray) -> np.ndarray:
        return self.vectors[self.row[buckets]]


@dataclass(frozen=True)
class PassageGroup:
    """Benchmark passages that are compared with windows at once.

    `row` gives each bucket a number (0: in no passage).  Entries from `starts[r]` to
    `starts[r + 1]` belong to number r: `parts` is the share of the vector of passage
    `owners` that one such word covers, and `most` the largest of them.  `norms` are the lengths of the
    passages' vectors, `steps` those of their windows, and `places` where the
    passages lie in the latent space, at length one.
    """

    passages: list[Passage]
    row: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    parts: np.ndarray
    most: np.ndarray
    norms: np.ndarray
    steps: np.ndarray
    places: np.ndarray


def folded_words(data: np.ndarray, offsets: np.ndarray) -> W.Words:
    return W.words(_FOLDED[data], offsets)


def _hashes(text: str) -> np.ndarray:
    return folded_words(*W.utf8(pa.array([text]))).hashes


def answer_of(text: str) -> str:
    """What follows the last "Answer:" or question mark, or else the last sentence."""
    parts = [p for p in re.split(r"(?i:answer:)|\?", text) if re.search(r"\w", p)]
    if len(parts) < 2:
        parts = [p for p in re.split(r"[.!\n]", text) if re.search(r"\w", p)]
    return parts[-1] if parts else ""


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - buckets.bit_length())).astype(np.int64)


def bucketed(documents: DataFrame, buckets: int) -> DataFrame:
    """The word buckets of every text of `documents` in order, as bytes of the smallest whole-number type that holds them."""
    kind = np.min_scalar_type(buckets - 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            found = folded_words(*W.utf8(batch.column("text")))
            data = _bucket(found.hashes, buckets).astype(kind)
            ends = pa.py_buffer((found.offsets * kind.itemsize).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(data)])], ["words"])

    return documents.select("text").mapInArrow(encode, "words binary")


def _word_lists(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and offsets of texts from `bucketed`, about a quarter of a million words at a time."""
    kind = np.min_scalar_type(buckets - 1)
    for batch in batches:
        sizes = pc.binary_length(batch.column("words")).to_numpy(zero_copy_only=False) // kind.itemsize
        cuts = np.append(np.flatnonzero(np.diff(np.cumsum(sizes) >> 18, prepend=-1)), len(sizes))
        for first, stop in zip(cuts[:-1], cuts[1:]):
            data = b"".join(batch.column("words").slice(first, stop - first).to_pylist())
            yield np.frombuffer(data, kind).astype(np.int64), np.append(0, np.cumsum(sizes[first:stop]))


def document_frequencies(texts: DataFrame, buckets: int) -> np.ndarray:
    """In how many rows of `texts` (from `bucketed`) each word bucket occurs; the number of rows at the end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets + 1, np.int64)
        for words, offsets in _word_lists(batches, buckets):
            pairs = np.sort(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * buckets + words)
            if len(pairs):
                totals[:-1] += np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])] % buckets, minlength=buckets)
            totals[-1] += len(offsets) - 1
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(totals[some])], ["bucket", "texts"])

    sums = texts.mapInArrow(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    totals = np.zeros(buckets + 1, np.int64)
    totals[sums.bucket.to_numpy(int)] = sums.texts.to_numpy(int)
    return totals


def inverse_frequencies(totals: np.ndarray) -> np.ndarray:
    """The weight of each bucket: the squared logarithm of how rare it is.

    The square lets the few rare words that a passage shares with its copies
    outweigh the many common ones that it shares with any text.
    """
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) ** 2 + 1e-3


def _run_sums(table: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of `table` that each run of `rows` names; runs have at most `size` rows, and row 0 of `table` is zero."""
    sums = np.zeros((len(starts), table.shape[1]), np.float32)
    # A few thousand rows at a time stay in the processor's cache.
    for first in range(0, len(starts), some := max(1, 4096 // size)):
        at = starts[first : first + some, None] + np.arange(size)
        named = np.where(at < ends[first : first + some, None], rows[np.minimum(at, len(rows) - 1)], 0)
        np.add.reduce(table[named], axis=1, out=sums[first : first + some])
    return sums


def _passage_lengths(rows: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The length of each passage's TF-IDF vector; passages start at `starts`, and `weights` are those of the words in `rows`."""
    owners = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
    keys = np.sort(owners * len(weights) + rows)
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    values = np.diff(heads, append=len(keys)) * weights[keys[heads] % len(weights)]
    return np.sqrt(np.bincount(keys[heads] // len(weights), values**2, len(starts)))


def _gram_product(texts: DataFrame, row: np.ndarray, weights: np.ndarray, factor: np.ndarray, settings: Retrieval, block: int = 64) -> np.ndarray:
    """The transpose of the matrix of all passages of `texts`, times that matrix, times `factor`.

    A passage's row is its TF-IDF vector of length one.  `row` gives the place of
    each bucket in the matrix, `weights` belong to places; both are 0 for words without
    one.  Executors add up the parts of all tasks, block by block, so the result's
    size alone decides what the driver receives.
    """
    width = factor.shape[1]
    schema = "block int, part binary"
    weighted = (factor * weights[:, None]).astype(np.float32)

    def blocks(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        parts = [total.astype(np.float32).tobytes() for total in totals.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(parts, pa.binary())], ["block", "part"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weighted.shape, np.float64)
        for words, offsets in _word_lists(batches, settings.buckets):
            if not len(words):
                continue
            rows = row[words]
            texts_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            heads = (np.arange(len(rows)) - offsets[texts_of]) % settings.passage_words == 0
            starts = np.flatnonzero(heads)
            lengths = np.maximum(_passage_lengths(rows, starts, weights), 1e-9)
            # Row 0 is for the padding of runs.
            inner = np.zeros((len(starts) + 1, width), np.float32)
            inner[1:] = _run_sums(weighted, rows, starts, np.append(starts[1:], len(rows)), settings.passage_words) / lengths[:, None] ** 2
            order = np.argsort(rows.astype(np.min_scalar_type(len(weighted))), kind="stable")
            order = order[np.searchsorted(rows[order], 1) :]
            at, owners = rows[order], np.cumsum(heads)[order]
            firsts = np.flatnonzero(np.diff(at, prepend=0))
            if not len(firsts):
                continue
            # Each word's passages are added up in pieces of 16, and then its pieces.
            ends = np.append(firsts[1:], len(at))
            pieces = -(-(ends - firsts) // 16)
            before = np.cumsum(pieces) - pieces
            begins = np.repeat(firsts - 16 * before, pieces) + 16 * np.arange(pieces.sum())
            total[at[firsts]] += np.add.reduceat(_run_sums(inner, owners, begins, np.minimum(begins + 16, np.repeat(ends, pieces)), 16), before)
        total *= weights[:, None]
        yield blocks({k: total[k : k + block] for k in range(0, len(total), block)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("block").to_pylist(), batch.column("part").to_pylist()):
                totals[k] = totals.get(k, 0.0) + np.frombuffer(part, np.float32).astype(np.float64)
        yield blocks(totals)

    product = np.zeros(factor.shape)
    for found in texts.mapInArrow(multiply, schema).repartition("block").mapInArrow(add, schema).collect():
        part = np.frombuffer(found.part, np.float32).reshape(-1, width)
        product[found.block : found.block + len(part)] = part
    return product


def latent_space(texts: DataFrame, totals: np.ndarray, settings: Retrieval, seed: int = 7) -> LatentSpace:
    """Fit the latent space on all passages of `texts` (from `bucketed`).

    It holds the leading right singular vectors of the corpus passages, by
    randomised range finding and a Nystrom approximation, each divided by its
    singular value: what all texts of a language share then counts no more than what
    only some of them do.
    """
    frequent = np.argsort(-totals[:-1], kind="stable")[: settings.vocabulary]
    frequent = np.sort(frequent[totals[frequent] > 1])
    row = np.zeros(settings.buckets, np.int32)
    row[frequent] = np.arange(1, len(frequent) + 1)
    weights = np.append(0, np.sqrt(inverse_frequencies(totals))[frequent])
    sketch = np.random.default_rng(seed).standard_normal((len(frequent) + 1, settings.dimensions + 8)).astype(np.float32)
    sketch = np.linalg.qr(_gram_product(texts, row, weights, sketch, settings))[0].astype(np.float32)
    product = _gram_product(texts, row, weights, sketch, settings)
    inner = sketch.T.astype(np.float64) @ product
    sizes, turns = np.linalg.eigh((inner + inner.T) / 2)
    known = sizes > 1e-5 * max(sizes[-1], 1e-9)
    vectors, roots, _ = np.linalg.svd(product @ (turns[:, known] / np.sqrt(sizes[known])), full_matrices=False)
    kept = np.flatnonzero(roots**2 > 1e-4 * max(roots.max(initial=0.0) ** 2, 1e-9))[: settings.dimensions]
    places = vectors[:, kept] / roots[kept]
    return LatentSpace(row, (places * weights[:, None]).astype(np.float32))


def _items(benchmark: DataFrame) -> DataFrame:
    """Every item_id beside the smallest one with the same text, under which the search knows it."""
    items = benchmark.where("text IS NOT NULL").select("text", F.col("item_id").cast("long").alias("item_id")).distinct()
    return items.join(items.groupBy("text").agg(F.min("item_id").alias("first_id")), "text").select("first_id", "item_id")


def passage_groups(benchmark: DataFrame, inverse: np.ndarray, latent: LatentSpace, settings: Retrieval) -> list[PassageGroup]:
    """The passages of a benchmark (item_id, text) with their vectors; it must fit in memory.

    Passages without words are left out; repeated ones are searched once, under
    the smallest item_id.
    """
    rows = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id")).orderBy("item_id", "text").collect()
    passages = [p for p in (Passage(r.item_id, _hashes(r.text), _hashes(answer_of(r.text))) for r in rows) if len(p.words)]
    groups = []
    for first in range(0, len(passages), settings.group):
        some = passages[first : first + settings.group]
        buckets = [_bucket(p.words, settings.buckets) for p in some]
        used = np.unique(np.concatenate(buckets))
        row = np.zeros(settings.buckets, np.int32)
        row[used] = np.arange(1, len(used) + 1)
        parts, norms = np.zeros((len(used) + 1, len(some)), np.float32), np.zeros(len(some))
        for k, words in enumerate(buckets):
            at, counts = np.unique(words, return_counts=True)
            values = counts * inverse[at]
            telling = values > 0.01 * values.max()
            norms[k] = np.linalg.norm(values[telling])
            parts[row[at[telling]], k] = (values * inverse[at])[telling] / norms[k] ** 2
        # A passage may start at any word of a step.
        steps = np.array([(len(p.words) + settings.step - 2) // settings.step + 1 for p in some])
        places = np.array([latent.of(words).sum(axis=0) for words in buckets])
        places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        numbers, owners = np.nonzero(parts)
        starts = np.searchsorted(numbers, np.arange(len(parts) + 1))
        groups.append(PassageGroup(some, row, starts, owners, parts[numbers, owners], parts.max(axis=1), norms, steps, places.astype(np.float32)))
    return groups


def common_subsequence(text: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each word of the passage."""
    places: dict[int, int] = {}
    for k, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(passage)) - 1
    row = full
    for word in text:
        if word in places:
            shared = row & places[word]
            row = ((row + shared) | (row - shared)) & full
    return len(passage) - row.bit_count()


def _contains(text: list[int], part: list[int]) -> bool:
    return any(text[k : k + len(part)] == part for k in range(len(text) - len(part) + 1)) if part else False


class Searcher:
    """Finds benchmark passages in batches of texts."""

    def __init__(self, groups: list[PassageGroup], inverse: np.ndarray, latent: LatentSpace, settings: Retrieval):
        self.groups, self.inverse, self.latent, self.settings = groups, inverse.astype(np.float32), latent, settings

    def candidates(self, found: W.Words) -> Iterator[tuple[int, int, int, float, Passage]]:
        """Text, first word, end, cosine and passage of each window that may hold the passage."""
        step = self.settings.step
        counts = np.diff(found.offsets)
        blocks = -(-counts // step)
        texts = np.repeat(np.arange(len(counts)), blocks)
        starts = np.repeat(found.offsets[:-1] - step * (np.cumsum(blocks) - blocks), blocks) + step * np.arange(len(texts))
        if not len(starts) or not self.groups:
            return
        last = np.repeat(np.cumsum(blocks), blocks)
        # Windows end where the last of their blocks does; `edges[b]` is the end of block b - 1.
        edges = np.append(starts, len(found.hashes))
        buckets = _bucket(found.hashes, self.settings.buckets)
        yield from self._alike(buckets, edges, texts, last)
        for group in self.groups:
            rows = group.row[buckets]
            # No passage can be covered further than by the most that each word covers of any.
            most = np.append(0, np.cumsum(group.most[rows], dtype=float))
            stops = np.minimum(np.arange(len(starts)) + group.steps.max(), last)
            reach = most[edges[stops]] - most[starts] >= self.settings.coverage - 1e-3
            for first in range(0, len(starts), 4096):
                near = first + np.flatnonzero(reach[first : first + 4096])
                if not len(near):
                    continue
                sums = self._sums(group, rows, edges, first, near, stops[near])
                for steps in np.unique(group.steps):
                    passages = np.flatnonzero(group.steps == steps)
                    ends = np.minimum(near + steps, last[near])
                    covered = sums[np.ix_(ends - first, passages)] - sums[np.ix_(near - first, passages)]
                    for a, b in np.argwhere(covered >= self.settings.coverage):
                        start, end, k = starts[near[a]], edges[ends[a]], passages[b]
                        cosine = covered[a, b] * group.norms[k] / np.sqrt(np.sum(self.inverse[buckets[start:end]] ** 2, dtype=float))
                        yield int(texts[near[a]]), int(start), int(end), min(1.0, float(cosine)), group.passages[k]

    def _alike(self, buckets: np.ndarray, edges: np.ndarray, texts: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int, int, float, Passage]]:
        """The windows that lie close to a passage in the latent group."""
        longest = max((int(group.steps.max()) for group in self.groups), default=0)
        for first in range(0, len(texts), 2048):
            starts = np.arange(first, min(first + 2048, len(texts)))
            stop = min(starts[-1] + longest, len(texts))
            blocks = _run_sums(self.latent.vectors, self.latent.row[buckets[edges[first] : edges[stop]]], edges[first:stop] - edges[first], edges[first + 1 : stop + 1] - edges[first], self.settings.step)
            sums = np.zeros((len(blocks) + 1, blocks.shape[1]), np.float32)
            np.cumsum(blocks, axis=0, out=sums[1:])
            for steps in np.unique(np.concatenate([group.steps for group in self.groups])):
                ends = np.minimum(starts + steps, last[starts])
                windows = sums[ends - first] - sums[: len(starts)]
                lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-9)
                for group in self.groups:
                    passages = np.flatnonzero(group.steps == steps)
                    cosines = windows @ group.places[passages].T / lengths[:, None]
                    for a, b in np.argwhere(cosines >= self.settings.cosine):
                        yield int(texts[starts[a]]), int(edges[starts[a]]), int(edges[ends[a]]), min(1.0, float(cosines[a, b])), group.passages[passages[b]]

    @staticmethod
    def _sums(group: PassageGroup, rows: np.ndarray, edges: np.ndarray, first: int, near: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """What the blocks from `first` on cover of each passage, summed up; blocks outside the windows from `near` to `stops` count as nothing."""
        count = int(stops.max()) - first
        open_windows = np.bincount(near - first, minlength=count + 1) - np.bincount(stops - first, minlength=count + 1)
        chosen = first + np.flatnonzero(np.cumsum(open_windows)[:-1])
        sums = np.zeros((count + 1, len(group.passages)))
        for k in range(0, len(chosen), 512):
            some = chosen[k : k + 512]
            sizes = edges[some + 1] - edges[some]
            at = rows[np.repeat(edges[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            # Only the passages that hold a word are touched for it.
            held = group.starts[at + 1] - group.starts[at]
            entries = np.repeat(group.starts[at] - np.cumsum(held) + held, held) + np.arange(held.sum())
            cells = np.repeat(np.repeat(np.arange(len(some)), sizes) * sums.shape[1], held) + group.owners[entries]
            sums[some - first + 1] = np.bincount(cells, group.parts[entries], len(some) * sums.shape[1]).reshape(len(some), -1)
        return np.cumsum(sums, axis=0, out=sums)

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float, bool]]:
        """By text number and item_id: best cosine, share of the passage found, and whether its answer is there."""
        found = folded_words(*W.utf8(texts))
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for text, start, end, cosine, passage in self.candidates(found):
            reach = len(passage.words)
            margin = (reach + self.settings.step) // 2
            around = found.hashes[max(found.offsets[text], start - margin) : min(found.offsets[text + 1], end + margin)].tolist()
            share = common_subsequence(around, passage.words.tolist()) / reach
            if share < self.settings.paraphrase:
                continue
            answered = _contains(around, passage.answer.tolist())
            if share >= self.settings.verbatim or answered:
                key = (text, passage.item_id)
                best[key] = max(best.get(key, (0.0, 0.0, False)), (cosine, share, answered), key=lambda x: x[1:])
        return best


def searcher(documents: DataFrame, benchmark: DataFrame, settings: Retrieval = Retrieval()) -> Searcher:
    """Prepare the search of `documents` (doc_id, text) for the passages of `benchmark` (item_id, text)."""
    texts = storage.save_and_read(bucketed(documents, settings.buckets), storage.scratch_dir(documents.sparkSession, "latent-space"), "texts")
    totals = document_frequencies(texts, settings.buckets)
    inverse, latent = inverse_frequencies(totals), latent_space(texts, totals, settings)
    return Searcher(passage_groups(benchmark, inverse, latent, settings), inverse, latent, settings)


def find_leaks(documents: DataFrame, benchmark: DataFrame, settings: Retrieval = Retrieval()) -> DataFrame:
    """One row per document and benchmark passage found in it.

    Columns: doc_id, item_id, cosine, passage_share (of the passage's words, in
    order) and has_answer.  Items with the same text are each reported.  Null and empty texts, and an empty benchmark, give no
    rows; repeated documents give repeated rows.
    """
    search = searcher(documents, benchmark, settings)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            leaks = search.leaks(batch.column("text"))
            texts = pa.array([text for text, _ in leaks], pa.int64())
            columns = [pa.array([x[k] for x in leaks.values()], kind) for k, kind in enumerate((pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(texts), pa.array([item for _, item in leaks], pa.int64()), *columns], ["doc_id", "item_id", "cosine", "passage_share", "has_answer"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    leaks = rows.mapInArrow(found, "doc_id long, item_id long, cosine double, passage_share double, has_answer boolean")
    return leaks.withColumnRenamed("item_id", "first_id").join(_items(benchmark), "first_id").select("doc_id", "item_id", "cosine", "passage_share", "has_answer")


def decontaminated(documents: DataFrame, benchmark: DataFrame, settings: Retrieval = Retrieval()) -> DataFrame:
    """The rows of `documents` in which no benchmark passage is found, with all their columns."""
    search = searcher(documents, benchmark, settings)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            leaking = {text for text, _ in search.leaks(batch.column("text"))}
            yield batch.filter(pa.array([k not in leaking for k in range(len(batch))], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the whole benchmark table in the whole documents table."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
