"""Language identification by sparse logistic regression on character n-grams.

A text's features are its character n-grams of length 1 to 3, in lower case and
hashed to a fixed number of buckets, weighted by term frequency and inverse
document frequency.  Document frequencies come from every training text.  The
weights are fitted with follow-the-regularised-leader, whose L1 and L2 penalties
leave most of them at zero, on a bounded sample of labelled texts; a
temperature fitted on texts left out of that sample calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import words as W

UNDETERMINED = "und"
# A score from which a prediction replaces a stored language.
SURE = 0.9


@dataclass(frozen=True)
class LanguageTraining:
    """Settings of the fit.

    texts_per_language bounds the labelled sample: each language gives about
    that many texts, or all it has.  l1 and l2 are the elastic-net penalties,
    rate and smoothing set the step of each weight.
    """

    buckets: int = 1 << 16
    texts_per_language: int = 500
    epochs: int = 4
    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 1e-3
    l2: float = 1e-3
    calibration_share: float = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: weights by bucket and language, with the inverse document frequencies multiplied in."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its calibrated probability.

        Null texts and texts without a letter are undetermined, with score 0; of
        languages that tie, the first in alphabetical order is taken.
        """
        buckets, offsets = ngram_buckets(texts, len(self.weights))
        counts = np.diff(offsets)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(buckets):
            some = np.flatnonzero(counts)
            for k in range(len(self.languages)):
                sums[some, k] = np.add.reduceat(self.weights[:, k][buckets], offsets[some], dtype=np.float64)
        logits = (sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
        chances = _softmax(logits)
        best = chances.argmax(axis=1)
        worded = np.array([has_letter(t.as_py()) for t in texts], bool)
        return [self.languages[k] if w else UNDETERMINED for k, w in zip(best, worded)], np.where(worded, chances.max(axis=1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of each text, text by text, and where those of each text start.

    Each character gives one n-gram of every length that ends at it; at a text's
    start, n-grams reach into blanks.
    """
    lowered = ["" if t is None else t.lower() for t in texts.to_pylist()]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in lowered], np.int64)
    starts = np.cumsum(sizes) - sizes
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    found = np.empty((len(points), 3), np.int32)
    total, before, edges = np.zeros(len(points), np.uint32), points, starts[sizes > 0]
    for k in range(3):
        total = total * np.uint32(0x01000193) + before + np.uint32(k + 1)
        found[:, k] = (total * np.uint32(0x9E3779B1)) >> shift
        shifted = np.empty_like(before)
        shifted[1:] = before[:-1]
        shifted[edges] = 0x20
        before = shifted
    return found.ravel(), np.concatenate([starts, [len(points)]]) * 3


def _document_frequencies(buckets: int):
    """A function for mapInArrow: in how many texts of the task each bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros(buckets, np.int64), np.zeros(buckets, bool)
        for batch in W.slices(batches, "text"):
            found, offsets = ngram_buckets(batch.column("text"), buckets)
            for a, b in zip(offsets, offsets[1:]):
                seen[:] = False
                seen[found[a:b]] = True
                totals += seen
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(totals[some])], ["bucket", "texts"])

    return count


def _features(buckets: int):
    """A function for mapInArrow: the distinct buckets of each text and their term frequencies."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            found, offsets = ngram_buckets(batch.column("text"), buckets)
            each = [np.unique(found[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])]
            shares = [(counts / max(1, counts.sum())).astype(np.float32).tobytes() for _, counts in each]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"), pa.array([b.astype(np.int32).tobytes() for b, _ in each], pa.binary()), pa.array(shares, pa.binary())],
                ["lang", "place", "buckets", "shares"],
            )

    return features


def fit_ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], n_languages: int, training: LanguageTraining) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader; rows are (language, buckets, values)."""
    gradients = np.zeros((training.buckets + 1, n_languages))
    squares = np.zeros_like(gradients)

    def weights(at) -> np.ndarray:
        z = gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
        return -shrunk / ((training.smoothing + np.sqrt(squares[at])) / training.rate + training.l2)

    for _ in range(training.epochs):
        for language, buckets, values in rows:
            at, x = np.append(buckets, training.buckets), np.append(values, 1.0)[:, None]
            w = weights(at)
            error = _softmax((w * x).sum(axis=0))
            error[language] -= 1
            g = x * error
            step = (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / training.rate
            gradients[at] += g - step * w
            squares[at] += g * g
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(logits: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which the held-back texts are most probable.

    One further text with an even chance of each language stands for errors that
    so few texts do not show; without it, a faultless fit would claim certainty.
    """
    if not len(logits):
        return 1.0
    choices = np.geomspace(0.01, 20, 200)
    losses = []
    for t in choices:
        logs = np.log(np.maximum(_softmax(logits / t), 1e-300))
        losses.append(-logs[np.arange(len(languages)), languages].sum() - logs.mean())
    return float(choices[int(np.argmin(losses))])


def train(labelled: DataFrame, training: LanguageTraining = LanguageTraining()) -> LanguageModel | None:
    """Fit a model to the columns doc_id, text and lang; None when no row has both a text and a language.

    Document frequencies cover all rows.  Texts enter the sample by a hash of
    their text, so the fit is the same however the rows are stored.  Copies of a
    text count once there, so that they neither crowd out other texts nor fill
    the sample.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    texts = labelled.groupBy("lang", F.xxhash64("text").alias("text")).agg(F.count("*").alias("copies"))
    counted = texts.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("copies")).collect()
    counts = {row.lang: row.texts for row in counted}
    if not counts:
        return None
    languages = tuple(sorted(counts))
    frequencies = labelled.select("text").mapInArrow(_document_frequencies(training.buckets), "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    total = sum(row.copies for row in counted)
    found = frequencies.toPandas()
    inverse = np.full(training.buckets, np.log(1 + total))
    inverse[found.bucket.to_numpy()] = np.log((1 + total) / (1 + found.texts.to_numpy())) + 0.1
    place = (F.xxhash64("text").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))).alias("place")
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, training.texts_per_language / counts[lang]))])
    sample = labelled.select("lang", "text", place).where(F.col("place") < shares[F.col("lang")]).dropDuplicates(["lang", "text"])
    rows = sample.mapInArrow(_features(training.buckets), "lang string, place double, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r.place * 1e6 % 1, r.lang, r.buckets))
    held_back = int(len(rows) * training.calibration_share)
    ready = []
    for row in rows:
        buckets = np.frombuffer(row.buckets, np.int32)
        values = np.frombuffer(row.shares, np.float32) * inverse[buckets]
        ready.append((languages.index(row.lang), buckets, values / max(1e-9, np.sqrt((values * values).sum()))))
    weights, bias = fit_ftrl(ready[held_back:], len(languages), training)
    # Scoring divides by the number of n-grams instead of the norm, which saves it from grouping them.
    scale = np.median([np.sqrt(((np.frombuffer(r.shares, np.float32) * inverse[np.frombuffer(r.buckets, np.int32)]) ** 2).sum()) for r in rows])
    weights = (weights * inverse[:, None] / max(scale, 1e-9)).astype(np.float32)
    logits = np.array([np.frombuffer(r.shares, np.float32) @ weights[np.frombuffer(r.buckets, np.int32)] + bias for r in rows[:held_back]])
    return LanguageModel(languages, weights, bias, fit_temperature(logits, np.array([x[0] for x in ready[:held_back]], int)))


def identify(documents: DataFrame, model: LanguageModel | None, schema: str, output) -> DataFrame:
    """Apply `output(batch, languages, scores)` to batches of `documents`, which need the column text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            if model is None:
                yield output(batch, [UNDETERMINED] * len(batch), np.zeros(len(batch)))
            else:
                yield output(batch, *model.score(batch.column("text")))

    return documents.mapInArrow(scored, schema)


def predictions(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each row, whatever its other columns."""

    def output(batch: pa.RecordBatch, languages: list[str], scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return identify(rows, model, "doc_id long, lang_pred string, score double", output)


def labelled(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows whose language can be told, with all their columns.

    lang becomes the predicted language where it is null or the model is sure.
    """

    def output(batch: pa.RecordBatch, languages: list[str], scores: np.ndarray) -> pa.RecordBatch:
        at = batch.schema.get_field_index("lang")
        predicted = pa.array(languages, batch.schema.field(at).type)
        lang = pc.coalesce(pc.if_else(pa.array(scores >= SURE), predicted, batch.column(at)), predicted)
        told = pa.array([found != UNDETERMINED for found in languages], pa.bool_())
        return batch.set_column(at, batch.schema.field(at), lang).filter(told)

    return identify(documents, model, documents.schema, output)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, which no fit sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_documents(spark: SparkSession, tables_dir: str) -> LanguageModel | None:
    """Fit a model to the documents table, without the quarter that is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return train(documents.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of the training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = predictions(documents, train_on_documents(spark, tables_dir))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
