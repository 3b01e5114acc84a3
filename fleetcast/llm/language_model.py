"""Log-probabilities of texts under a unigram and a hashed maximum-entropy model.

Word counts cover all training texts.  The maximum-entropy model predicts a word
by a softmax over nested classes: all words are split in two classes of about equal
count, these in two again, and so on down to single words.  At each split, weights of
the last word and of the one before it move the chances away from the classes'
counts.  So the context tells words of one class
apart, too.  Words too rare to be held in memory share one place in the classes and
have their share of its count.

Weights are found by a hash of context and split, in a table that grows with the
training texts.  Every task fits weights to its share of the texts by gradient steps.
The tasks' weights are averaged on the executors, by how much each task has learnt of
them, and saved in files that the scoring tasks read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm import words as W
from fleetcast.llm.pretokens import Lookup
from fleetcast.llm.shared_files import new_file, open_file

_END = np.uint64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class EntropyModel:
    """Settings: words and weights for each root of the number of training tokens, least numbers of both, tokens of a gradient step, and its size.

    A task's memory thus grows with the root of the corpus: 100 TB of text make
    about eight gigabytes of weights, for which executors need room.
    """

    words_per_root: int = 4
    weights_per_root: int = 512
    least_words: int = 1 << 18
    least_weights: int = 1 << 16
    batch: int = 1 << 13
    rate: float = 0.15


@dataclass(frozen=True)
class Classes:
    """Nested classes of numbered words; the split before word s has number s.

    `left` and `right` are the next splits on either side (0: a single word), `bias`
    the log odds of the right side by its count, and `keys` a random number for each.
    """

    root: int
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    keys: np.ndarray

    def path(self, words: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By depth: places in `words` that still have a split, hashes of it in each context, its log odds by count, and whether the word is on its right."""
        at, split = np.arange(len(words)), np.full(len(words), self.root, np.int32)
        while self.root and len(at):
            beyond = words >= split
            yield at, contexts + self.keys[split], self.bias[split], beyond
            split = np.where(beyond, self.right[split], self.left[split])
            on = np.flatnonzero(split)
            if len(on) < len(at):
                at, split, words, contexts = at[on], split[on], words[on], contexts[:, on]


def nested_classes(counts: np.ndarray) -> Classes:
    """Split words with these counts, in their order, where the counts of both sides are closest to equal."""
    size = len(counts)
    sums = np.append(0, np.cumsum(counts, dtype=np.float64))
    left, right, bias = np.zeros(size, np.int32), np.zeros(size, np.int32), np.zeros(size, np.float32)
    low, high, parent, side = np.array([0]), np.array([size]), np.array([0]), np.array([False])
    root = 0
    while True:
        several = high - low > 1
        low, high, parent, side = low[several], high[several], parent[several], side[several]
        if not len(low):
            break
        half = (sums[low] + sums[high]) / 2
        split = np.searchsorted(sums, half)
        split -= half - sums[split - 1] < sums[split] - half
        split = np.clip(split, low + 1, high - 1)
        bias[split] = np.log((sums[high] - sums[split]) / (sums[split] - sums[low]))
        if root:
            right[parent[side]], left[parent[~side]] = split[side], split[~side]
        else:
            root = int(split[0])
        low, high = np.concatenate([low, split]), np.concatenate([split, high])
        parent, side = np.tile(split, 2), np.repeat([False, True], len(split))
    return Classes(root, left, right, bias, W.mixed(np.arange(1, size + 1, dtype=np.uint64)))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of all training tokens, and of each word held in memory, most frequent first."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray

    @property
    def rare_tokens(self) -> int:
        return self.tokens - int(self.counts.sum())

    def lookup(self) -> Lookup:
        found = Lookup(max(8, (4 * len(self.words)).bit_length()))
        found.add(self.words, np.arange(len(self.words), dtype=np.int32))
        return found

    def classes(self) -> Classes:
        """Classes of the held words and, after them, of all others as one; unseen words count as one token."""
        return nested_classes(np.append(self.counts, self.rare_tokens + 1))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case, with one end token after each text, and where each text starts."""
    data, offsets = W.utf8(column)
    found = W.words(W.lower_ascii(data), offsets)
    return np.insert(found.hashes, found.offsets[1:], _END), found.offsets + np.arange(len(found.offsets))


def count_tokens(texts: DataFrame) -> DataFrame:
    """token (a 64-bit hash) and n, its count in the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            hashes, counts = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
            return hashes[order][heads], np.add.reduceat(counts[order], heads)

        for batch in W.slices(batches, "text"):
            parts.append(np.unique(tokens(batch.column("text"))[0], return_counts=True))
            if sum(len(hashes) for hashes, _ in parts) > 1 << 21:
                parts = [merged()]
                if len(parts[0][0]) > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], ["token", "n"])
                    parts = []
        if parts:
            hashes, counts = merged()
            for k in range(0, len(hashes), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[k : k + (1 << 16)].view(np.int64)), pa.array(counts[k : k + (1 << 16)])], ["token", "n"])

    return texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, settings: EntropyModel) -> Vocabulary:
    """Read the totals of `counts` (token, n), and its most frequent words that occur more than once."""
    sizes = sorted(((row.n, row["count"]) for row in counts.groupBy("n").count().collect()), reverse=True)
    total, distinct = sum(n * k for n, k in sizes), sum(k for _, k in sizes)
    limit = max(settings.least_words, int(settings.words_per_root * total**0.5))
    least, held = None, 0
    for n, k in sizes:
        if held + k > limit or n < 2:
            break
        least, held = n, held + k
    frequent = counts.where(F.col("n") >= least).toPandas() if least else counts.limit(0).toPandas()
    frequent = frequent.sort_values(["n", "token"], ascending=[False, True])
    return Vocabulary(total, distinct, frequent["token"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64))


def weight_bits(known: Vocabulary, settings: EntropyModel) -> int:
    """The number of weights, as a power of two."""
    return round(np.log2(max(settings.least_weights, settings.weights_per_root * known.tokens**0.5)))


def _contexts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the last token before each one, and of the one before that, in the same text."""
    last, second = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.uint64)
    last[1:], second[2:] = hashes[:-1], hashes[:-2]
    last[starts], second[starts] = 0, 0
    second[starts[starts + 1 < len(hashes)] + 1] = 0
    return np.stack([W.mixed(last + np.uint64(1)), W.mixed(second * np.uint64(3) + np.uint64(2))])


def _log_chances(weights: np.ndarray, classes: Classes, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's chance after its contexts."""
    shift, total = np.uint64(65 - len(weights).bit_length()), np.zeros(len(words))
    for at, hashes, bias, beyond in classes.path(words, contexts):
        odds = weights[hashes >> shift].sum(axis=0) + bias
        total[at] -= np.log(1 + np.exp(np.minimum(np.where(beyond, -odds, odds), np.float32(80))))
    return total


def _learn(weights: np.ndarray, squares: np.ndarray, classes: Classes, contexts: np.ndarray, words: np.ndarray, rate: float) -> None:
    """One gradient step at each split on the words' paths; `squares` sums up the squared gradients of each weight."""
    shift = np.uint64(65 - len(weights).bit_length())
    for _, hashes, bias, beyond in classes.path(words, contexts):
        rows = (hashes >> shift).view(np.int64)
        error = 1 / (1 + np.exp(-weights[rows].sum(axis=0) - bias)) - beyond.astype(np.float32)
        rows, error = rows.ravel(), np.tile(error, len(rows))
        np.add.at(squares, rows, error * error)
        np.subtract.at(weights, rows, np.float32(rate) * error / np.sqrt(squares[rows] + np.float32(1)))


def train_weights(texts: DataFrame, known: Vocabulary, settings: EntropyModel, work_dir: str) -> list[str]:
    """Fit the weights in one pass over all texts; gives the files that hold them, in order."""
    bits = weight_bits(known, settings)
    part = 1 << max(0, bits - 6)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, classes = known.lookup(), known.classes()
        weights, squares = np.zeros(1 << bits, np.float32), np.zeros(1 << bits, np.float32)
        for batch in W.slices(batches, "text"):
            hashes, offsets = tokens(batch.column("text"))
            contexts, words = _contexts(hashes, offsets[:-1]), lookup.find(hashes)
            words[words < 0] = len(known.words)
            for k in range(0, len(hashes), settings.batch):
                _learn(weights, squares, classes, contexts[:, k : k + settings.batch], words[k : k + settings.batch], settings.rate)
        for k in range(0, len(weights), part):
            used = squares[k : k + part] > 0
            # What was learnt of a weight only serves to average it: a byte holds its logarithm, to within 4 %.
            learnt = np.clip(np.rint(10 * np.log2(1 + 64 * squares[k : k + part][used])), 1, 255)
            columns = [np.packbits(used).tobytes(), weights[k : k + part][used].astype(np.float16).tobytes(), learnt.astype(np.uint8).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([k // part], pa.int32()), *(pa.array([x], pa.binary()) for x in columns)], ["part", "used", "weights", "learnt"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = sums.setdefault(row["part"], np.zeros((2, part), np.float32))
                at = np.flatnonzero(np.unpackbits(np.frombuffer(row["used"], np.uint8), count=part))
                learnt = np.exp2(np.frombuffer(row["learnt"], np.uint8) / np.float32(10)) - 1
                total[0, at] += np.frombuffer(row["weights"], np.float16) * learnt
                total[1, at] += learnt
        for number, (weights, learnt) in sums.items():
            with new_file(f"{work_dir}/weights", str(number)) as (out, path):
                out.write((weights / np.maximum(learnt, np.float32(1e-9))).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([path])], ["part", "path"])

    parts = texts.select("text").mapInArrow(fit, "part int, used binary, weights binary, learnt binary")
    files = parts.repartition("part").mapInArrow(average, "part int, path string").collect()
    return [file.path for file in sorted(files, key=lambda file: file.part)]


def read_weights(paths: list[str]) -> np.ndarray:
    """The weights in these files; a single zero where there are none."""
    parts = []
    for path in paths:
        with open_file(path) as file:
            parts.append(np.frombuffer(file.read(), np.float32))
    return np.concatenate(parts) if parts else np.zeros(1, np.float32)


def score(documents: DataFrame, counts: DataFrame, known: Vocabulary, weights: list[str], settings: EntropyModel, work_dir: str) -> DataFrame:
    """Scores of each row of `documents`, which needs doc_id and text.

    The result has doc_id, n_tokens, n_known (tokens of the training texts),
    base_score (unigram, each count plus one) and score (maximum entropy), both
    as log10 of the text's probability.  Null texts are empty: one end token.
    Counts of rare words come by a join, so no vocabulary has to fit in memory.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, classes, table = known.lookup(), known.classes(), read_weights(weights)
        logs = np.append(np.log10(known.counts + 1.0), 0)
        # A rare word's share of its class is its count plus one, joined below, by this.
        shared = np.log10(known.rare_tokens + known.distinct - len(known.words) + 1.0)
        for batch in W.slices(batches, "text"):
            hashes, offsets = tokens(batch.column("text"))
            contexts, found = _contexts(hashes, offsets[:-1]), lookup.find(hashes)
            words, chances = np.where(found < 0, len(known.words), found), np.empty(len(hashes))
            for k in range(0, len(hashes), settings.batch):
                chances[k : k + settings.batch] = _log_chances(table, classes, contexts[:, k : k + settings.batch], words[k : k + settings.batch])
            rare = found < 0
            ends = np.concatenate([[0], np.cumsum(rare)])[offsets]
            sums = [np.add.reduceat(x, offsets[:-1]) for x in (logs[found], chances / np.log(10) - shared * rare, rare.astype(np.int64))]
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(sizes - sums[2]), pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))],
                ["doc_id", "n_tokens", "frequent", "frequent_logs", "score", "rare"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.mapInArrow(scored, "doc_id long, n_tokens long, frequent long, frequent_logs double, score double, rare array<long>")
    rows = storage.save_and_read(rows.withColumn("row", F.monotonically_increasing_id()), work_dir, "scored")
    least = int(known.counts.min()) if len(known.counts) else None
    rare = counts if least is None else counts.where(F.col("n") < least)
    logs = rows.select("row", F.explode("rare").alias("token")).join(rare, "token").groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    whole = float(np.log10(known.tokens + known.distinct + 1.0))
    found, rare_logs = F.coalesce("found", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(logs, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent") + found).alias("n_known"),
        (F.col("frequent_logs") + rare_logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by a checksum of their id, which the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str, settings: EntropyModel = EntropyModel()) -> DataFrame:
    """Train on the documents table without its held-out part, and score the whole table."""
    documents, work_dir = spark.read.parquet(f"{tables_dir}/documents.parquet"), storage.scratch_dir(spark, "language-model")
    training = documents.where(~held_out(F.col("doc_id")))
    counts = storage.save_and_read(count_tokens(training), work_dir, "counts")
    known = vocabulary(counts, settings)
    scores = score(documents, counts, known, train_weights(training, known, settings, work_dir), settings, work_dir)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
