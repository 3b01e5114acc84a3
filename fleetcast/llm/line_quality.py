"""Which documents to keep, by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its make-up
(symbols, digits, capitals, word lengths, repeats) and each pair of neighbouring
labels; Viterbi decoding gives the best labelling of the whole text.  Documents
whose words mostly stand in content lines are kept, if they also pass two plain
rules: at least ten words, and at most a fifth of them in repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import words as W

WINDOW = 5
CONTENT, BOILERPLATE = 0, 1
_KINDS = {
    "symbols": b"#*$%&|<>",
    "digits": b"0123456789",
    "capitals": bytes(range(65, 91)),
    "marks": b"!?.,;:",
    "space": b" \t\n\v\f\r",
}


@dataclass(frozen=True)
class LineTraining:
    """Settings: texts_per_label bounds the labelled sample, least_content is the share of words that must be content."""

    texts_per_label: int = 2000
    steps: int = 60
    rate: float = 0.2
    penalty: float = 1e-3
    least_content: float = 0.5


@dataclass(frozen=True)
class LineModel:
    """Emission weights by feature and label, after scaling, and weights of neighbouring labels."""

    mean: np.ndarray
    scale: np.ndarray
    emissions: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.emissions[:-1] + self.emissions[-1]


@dataclass(frozen=True)
class TextLines:
    """The lines that hold a word, of some texts: features, words in each, and where each text's lines start."""

    features: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Measures:
    """Counts of each text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(column: pa.Array) -> tuple[Measures, TextLines]:
    """Count words, symbols and repeats of whole texts, and describe their lines."""
    data, offsets = W.utf8(column)
    found = W.words(data, offsets)
    texts = found.texts
    kinds = {}
    for name, chars in _KINDS.items():
        table = np.zeros(256, bool)
        table[list(chars)] = True
        kinds[name] = _sums(table[data])
    lead = _sums(W.code_points(data))

    windows = W.window_hashes(found.hashes, WINDOW)
    inside = texts[WINDOW - 1 :] == texts[: len(windows)]
    again = inside & _repeats(np.where(inside, W.mixed(windows + texts[: len(windows)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.arange(len(windows), dtype=np.uint64)))
    cover = np.zeros(len(texts) + 1, np.int64)
    cover[: len(windows)] += again
    cover[WINDOW : WINDOW + len(windows)] -= again
    repeated = _sums(np.cumsum(cover[:-1]) > 0)

    edges = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 0x0A) + 1]))
    edges = edges[edges < len(data)]
    ends = np.append(edges[1:], len(data))
    first = np.searchsorted(found.starts, edges)
    n_words = np.diff(np.append(first, len(texts)))
    edges, ends, first, n_words = (x[n_words > 0] for x in (edges, ends, first, n_words))
    # A line ends before its line feed, if it has one.
    stops = ends - (data[ends - 1] == 0x0A) if len(ends) else ends
    owners = texts[first] if len(first) else first
    keys = W.mixed(W.span_hashes(data, edges, stops) + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    lines = np.searchsorted(owners, np.arange(len(column) + 1))

    of_lines = {name: (sums[stops] - sums[edges]) for name, sums in kinds.items()}
    chars = np.maximum(lead[stops] - lead[edges] - of_lines["space"], 1)
    stutter = _sums(np.append(False, found.hashes[1:] == found.hashes[:-1]))
    last = first + n_words
    features = np.stack(
        [
            *(of_lines[name] / chars for name in ("symbols", "digits", "capitals", "marks")),
            np.minimum(chars / n_words, 30),
            np.log1p(n_words),
            (stutter[last] - stutter[first]) / n_words,
            (repeated[last] - repeated[first]) / n_words,
            later,
        ],
        axis=1,
    ).astype(np.float32)
    per_text = lambda sums, at: np.diff(sums[at])
    measures = Measures(
        np.diff(found.offsets),
        per_text(lead, offsets) - per_text(kinds["space"], offsets),
        per_text(kinds["symbols"], offsets),
        per_text(_sums(later), lines),
        per_text(repeated, found.offsets),
    )
    return measures, TextLines(features, n_words, lines)


def _columns(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The first lines of all texts, then the second ones of those that have one, and so on; longest texts first."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = offsets[:-1][order], sizes[order]
    for k in range(int(sizes[0]) if len(sizes) else 0):
        yield starts[: np.searchsorted(-sizes, -k, side="left")] + k


def fit_chain(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, training: LineTraining) -> LineModel:
    """Maximise the conditional likelihood of the labels, by forward-backward sums and gradient steps."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.concatenate([(features - mean) / scale, np.ones((len(features), 1))], axis=1)
    columns, truth = list(_columns(offsets)), np.eye(2)[labels]
    inner = np.ones(len(labels), bool)
    inner[offsets[:-1]] = False
    pairs = np.flatnonzero(inner)
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[pairs - 1], labels[pairs]), 1)
    weights, moves = np.zeros((x.shape[1], 2)), np.zeros((2, 2))
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(training.steps):
        emitted = x @ weights
        ahead, back = emitted.copy(), np.zeros_like(emitted)
        for before, now in zip(columns, columns[1:]):
            ahead[now] += np.logaddexp.reduce(ahead[before[: len(now)]][:, :, None] + moves, axis=1)
        for before, now in reversed(list(zip(columns, columns[1:]))):
            back[before[: len(now)]] = np.logaddexp.reduce(moves + (emitted[now] + back[now])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + back, axis=1, keepdims=True)
        joint = ahead[pairs - 1][:, :, None] + moves + (emitted[pairs] + back[pairs])[:, None, :] - total[pairs][:, :, None]
        steps = x.T @ (truth - np.exp(ahead + back - total)) / len(x), (observed - np.exp(joint).sum(axis=0)) / len(x)
        for values, step, square in zip((weights, moves), steps, squares):
            step = step - training.penalty * values
            square += step * step
            values += training.rate * step / np.sqrt(square)
    return LineModel(mean, scale, weights, moves)


def best_labels(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Viterbi decoding of one text's lines; ties go to content."""
    (cc, cb), (bc, bb) = moves.tolist()
    content = boilerplate = 0.0
    back = []
    for k, (c, b) in enumerate(scores.tolist()):
        if k:
            stay, move = content + cc >= boilerplate + bc, boilerplate + bb > content + cb
            back.append((CONTENT if stay else BOILERPLATE, BOILERPLATE if move else CONTENT))
            content, boilerplate = max(content + cc, boilerplate + bc), max(boilerplate + bb, content + cb)
        content, boilerplate = content + c, boilerplate + b
    label = CONTENT if content >= boilerplate else BOILERPLATE
    labels = [label]
    for choices in reversed(back):
        label = choices[label]
        labels.append(label)
    return labels[::-1][: len(scores)]


def train(documents: DataFrame, labels: DataFrame, training: LineTraining = LineTraining()) -> LineModel | None:
    """Fit the model to documents labelled good (quality 1) or bad (0); None unless there are both.

    All lines of a document take its label.  The sample is chosen by a hash of
    doc_id, about texts_per_label documents of each label.
    """
    labels = labels.where("quality IN (0, 1)").select(F.col("doc_id"), F.col("quality"))
    counts = {row.quality: row["count"] for row in labels.groupBy("quality").count().collect()}
    place = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    share = F.when(F.col("quality") == 1, training.texts_per_label / counts.get(1, 1)).otherwise(training.texts_per_label / counts.get(0, 1))
    chosen = F.broadcast(labels.where(place < share).dropDuplicates(["doc_id"]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            _, lines = measure(batch.column("text"))
            rows = [lines.features[a:b].tobytes() for a, b in zip(lines.offsets, lines.offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    sample = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    rows = sorted(sample.mapInArrow(describe, "doc_id long, quality int, features binary").where("length(features) > 0").collect())
    if len({row.quality for row in rows}) < 2:
        return None
    texts = [np.frombuffer(row.features, np.float32).reshape(-1, 9) for row in rows]
    sizes = np.array([len(t) for t in texts])
    targets = np.repeat([CONTENT if row.quality else BOILERPLATE for row in rows], sizes)
    return fit_chain(np.concatenate(texts).astype(np.float64), targets, np.concatenate([[0], np.cumsum(sizes)]), training)


def judge(documents: DataFrame, model: LineModel | None, training: LineTraining = LineTraining()) -> DataFrame:
    """Measures of each row and whether it is kept; null texts are empty and fail.

    n_dup_lines counts lines with a word that equal an earlier one, n_repeat_words
    the words in runs of five that occur twice or more.  content_share is that of
    the words in content lines; without a model every line is content.
    """
    counts = list(Measures.__dataclass_fields__)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            found, lines = measure(batch.column("text"))
            content = lines.words.astype(np.float64)
            if model is not None and len(content):
                scores = model.scores(lines.features)
                labels = [label for a, b in zip(lines.offsets, lines.offsets[1:]) if b > a for label in best_labels(scores[a:b], model.moves)]
                content *= np.array(labels) == CONTENT
            shares = np.diff(np.concatenate([[0], np.cumsum(content)])[lines.offsets]) / np.maximum(found.n_words, 1)
            failed = (found.n_words < 10) | (100 * found.n_repeat_words > 20 * found.n_words)
            kept = ~failed & (shares >= training.least_content)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(getattr(found, name), pa.int64()) for name in counts), pa.array(failed), pa.array(kept), pa.array(shares)],
                ["doc_id", *counts, "base_failed", "kept", "content_share"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(judged, "doc_id long, " + ", ".join(f"{name} long" for name in counts) + ", base_failed boolean, kept boolean, content_share double")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labels table and judge the whole documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(documents, train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
