"""Groups of near-duplicate documents by ProbMinHash and banding.

Each text becomes a weighted set of five-word shingles; a shingle that occurs
n times weighs 1 + ln n.  Its elements arrive at the registers of a signature
as Poisson processes whose rates are the weights, and a register keeps the
element that came first.  Two signatures then agree in a register with the
probability Jaccard similarity of the two sets.  Texts that agree in all
registers of a band are compared by their whole shingle sets, and those with a
Jaccard similarity of at least 0.8 are linked.  As the sets are compared without
weights, texts that repeat shingles also get bands in which every shingle weighs 1;
for all other texts the two are the same.

Within a band's bucket every text is first compared with one leader.  Only texts
outside the leader's class then meet the others of the bucket, and of those only
the ones that their edits leave a chance to be alike.  Big groups of copies so
cost a few comparisons per text, not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm import words as W
from fleetcast.llm.components import connected_components


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: least similarity, bands, and registers in each band."""

    similarity: float = 0.8
    bands: int = 20
    band_rows: int = 5


def weighted_shingles(found: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 32-bit hash and weight of each distinct shingle, sorted by text and hash."""
    texts, hashes = W.shingles(found)
    keys, counts = np.unique((texts.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), 1 + np.log(counts)


def signatures(texts: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures: for each text and register the element that arrived first.

    An element's arrivals are the points of a Poisson process whose rate is its
    weight; each point hits one register.  An element is dropped as soon as its
    time is past the last first arrival at its text's registers, since no later
    point of it can count.  Texts without elements have registers of all ones.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.full(n_texts * registers, empty)
    at, time, point, points = np.arange(len(texts)), np.zeros(len(texts)), 0, 1
    while len(at):
        seeds = W.mixed(elements[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[:, None] + np.arange(point, point + points, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = W.mixed(seeds)
        gaps = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weights[at][:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        slots = texts[at][:, None] * registers + ((bits & np.uint64(0x7FF)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        # An arrival's time as float32 bits, which sort as the times do, above its element.
        arrivals = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | elements[at].astype(np.uint64)[:, None]
        np.minimum.at(first, slots.ravel(), arrivals.ravel())
        last = (first.reshape(n_texts, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        last = np.where(np.isnan(last), np.inf, last)
        time = times[:, -1]
        going = time <= last[texts[at]]
        at, time, point, points = at[going], time[going], point + points, min(2 * points, 256)
    return first.reshape(n_texts, registers).astype(np.uint32)


def band_keys(signed: np.ndarray, settings: NearDuplicates) -> np.ndarray:
    """A key for each text and band of registers."""
    registers = signed.reshape(len(signed), settings.bands, settings.band_rows)
    keys = np.zeros(registers.shape[:2], np.uint64)
    for k in range(settings.band_rows):
        keys = W.mixed(keys + registers[:, :, k] + np.uint64(1))
    return W.mixed(keys + np.arange(settings.bands, dtype=np.uint64)).view(np.int64)


def _features(settings: NearDuplicates):
    """A function for mapInArrow: content digest, band keys and shingle set of each text."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            n = len(batch)
            found = W.words(*W.utf8(batch.column("text")))
            texts, elements, weights = weighted_shingles(found)
            registers = settings.bands * settings.band_rows
            keys = band_keys(signatures(texts, elements, weights, n, registers), settings)
            some = np.flatnonzero(np.diff(found.offsets) > 0)
            repeating = np.unique(texts[weights > 1])
            chosen = np.isin(texts, repeating)
            plain = signatures(np.searchsorted(repeating, texts[chosen]), elements[chosen], np.ones(chosen.sum()), len(repeating), registers)
            owners = np.repeat(np.concatenate([some, repeating]), settings.bands)
            buckets = np.concatenate([keys[some], band_keys(plain, settings)]).ravel()[np.argsort(owners, kind="stable")]
            at = np.searchsorted(texts, np.arange(n + 1))
            content = [hashlib.blake2b(found.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(found.offsets, found.offsets[1:])]
            bands = pa.ListArray.from_arrays(pa.array(np.searchsorted(np.sort(owners), np.arange(n + 1)), pa.int32()), pa.array(buckets))
            shingles = [elements[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(content, pa.binary()), bands, pa.array(shingles, pa.binary())], ["doc_id", "content", "bands", "shingles"])

    return features


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A function for mapInArrow: how many shingles two texts have, and how many both have."""
    for batch in batches:
        rows = []
        for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
            x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            merged = np.sort(np.concatenate([x, y]))
            rows.append((len(merged), int(np.count_nonzero(merged[1:] == merged[:-1]))))
        sizes, both = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(sizes, pa.int64()), pa.array(both, pa.int64())], ["a", "b", "sizes", "both"])


def _texts_by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A function for mapInArrow: in how many texts of some rows each shingle occurs."""
    for batch in batches:
        elements = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("shingles")]
        found, counts = np.unique(np.concatenate([*elements, np.zeros(0, np.uint32)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts)], ["shingle", "n"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A function for mapInArrow: a row for each text and shingle."""
    for batch in batches:
        elements = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("shingles")]
        texts = np.repeat(np.arange(len(batch)), [len(x) for x in elements])
        yield pa.RecordBatch.from_arrays([batch.column("b").take(pa.array(texts)), pa.array(np.concatenate([*elements, np.zeros(0, np.uint32)]).astype(np.int64))], ["b", "shingle"])


def _compared(pairs: DataFrame, shingles: DataFrame, similarity: float, path: str) -> DataFrame:
    """Each pair (a, b) once, with a < b, the number of common shingles (both), and whether the sets are alike."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    joined = pairs.join(shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_shingles")), "b").join(
        shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_shingles")), "a"
    )
    counted = joined.mapInArrow(_common, "a long, b long, sizes long, both long")
    alike = F.col("both") >= similarity * (F.col("sizes") - F.col("both"))
    return storage.save_and_read(counted.select("a", "b", "both", alike.alias("alike")), path, "compared")


def _own_and_shared(shingles: DataFrame, texts: DataFrame) -> DataFrame:
    """For each text b of `texts`: how many of its shingles no other text has (own), and how many some have (shared)."""
    common = shingles.select("shingles").mapInArrow(_texts_by_shingle, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    chosen = shingles.select(F.col("doc_id").alias("b"), "shingles").join(texts, "b", "left_semi")
    found = chosen.mapInArrow(_each_shingle, "b long, shingle long").join(common, "shingle", "left")
    return found.groupBy("b").agg(F.count_if(F.col("n").isNull()).alias("own"), F.count("n").alias("shared"))


def _with_a_chance(met: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a text outside its leader's class and another of the same bucket that can be alike.

    Two texts have at most so much in common: of the leader's shingles the
    smaller share that either has, and of other shingles the smaller number that
    either has and any other text has, too.  Copies with many edits of their own
    so drop out before they are compared.  A pair that shares several buckets is
    judged in the first of them.
    """
    columns = ("both", "own", "shared", "buckets")
    one = met.where("outside").select("bucket", "b", *columns)
    other = met.select("bucket", F.col("b").alias("a"), *[F.col(c).alias(f"{c}_a") for c in columns])
    most = F.least("both", "both_a") + F.least(F.col("shared") - F.col("both"), F.col("shared_a") - F.col("both_a"))
    needed = (F.col("own") + F.col("shared") + F.col("own_a") + F.col("shared_a")) * (similarity / (1 + similarity))
    first = F.array_min(F.array_intersect("buckets", "buckets_a")) == F.col("bucket")
    return one.join(other, "bucket").where((F.col("a") != F.col("b")) & (most + 1e-6 >= needed) & first).select("a", "b")


def _led(buckets: DataFrame, work_dir: str) -> DataFrame:
    """The texts b that share a bucket, each with the bucket's leader a.

    The text that shares the most buckets leads: the original of a group of edited
    copies is nearer to each of them than they are to each other.  Sizes and
    leaders come from aggregates that start before the shuffle, so a bucket with
    very many texts is never sorted in one task.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = storage.save_and_read(buckets.join(sizes, "bucket"), work_dir, "shared")
    weights = shared.groupBy("b").agg(F.sum("n").alias("weight"))
    first = F.min(F.struct((-F.col("weight")).alias("rank"), F.col("b").alias("a")))
    leaders = storage.save_and_read(shared.join(weights, "b").groupBy("bucket").agg(first.alias("first")).select("bucket", "first.a"), work_dir, "leaders")
    return storage.save_and_read(shared.select("bucket", "b").join(leaders, "bucket"), work_dir, "ranked")


def near_duplicate_classes(documents: DataFrame, work_dir: str, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and class_size.

    `documents` needs the columns doc_id and text; others are ignored.  Texts
    with the same words in the same order are one text.  A text of fewer than
    five words is one shingle.  Null texts and texts without words are in no
    group: each is its own class.  Repeated rows give repeated results, and an
    empty table an empty one.  Intermediate tables go to `work_dir`.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = storage.save_and_read(rows.mapInArrow(_features(settings), "doc_id long, content binary, bands array<long>, shingles binary"), work_dir, "features")
    originals = features.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("original"))
    originals = storage.save_and_read(originals, work_dir, "originals")
    banded = features.select("doc_id", "bands").join(originals.select(F.col("original").alias("doc_id")), "doc_id", "left_semi")
    waiting = _led(banded.select(F.explode(F.array_distinct("bands")).alias("bucket"), F.col("doc_id").alias("b")), work_dir)
    led = waiting.where("a != b")
    # The members grow with the corpus, so they are never broadcast.
    members = waiting.select(F.col("b").alias("doc_id")).distinct().hint("merge")
    shingles = storage.save_and_read(features.select("doc_id", "shingles").join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]), work_dir, "shingles")
    compared = _compared(led, shingles, settings.similarity, f"{work_dir}/first")
    links = compared.where("alike").select("a", "b")
    roots = connected_components(links, f"{work_dir}/classes")

    # What each text has in common with its bucket's leader, and whether it is outside the leader's class.
    sides = led.select("bucket", F.col("b").alias("text"), F.col("a").alias("leader"), F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    of_leader, of_text = (roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in ("leader", "text"))
    met = sides.join(compared.select("a", "b", "both"), ["a", "b"]).join(of_text, "text", "left").join(of_leader, "leader", "left")
    outside = ~F.coalesce(F.col("text_root") == F.col("leader_root"), F.lit(False))
    met = storage.save_and_read(met.select("bucket", "text", "both", outside.alias("outside")), work_dir, "met")
    met = met.join(met.where("outside").select("bucket").distinct(), "bucket", "left_semi")
    counts = _own_and_shared(shingles, met.select(F.col("text").alias("b")).distinct())
    buckets = met.groupBy(F.col("text").alias("b")).agg(F.collect_set("bucket").alias("buckets"))
    met = storage.save_and_read(met.withColumnRenamed("text", "b").join(counts, "b").join(buckets, "b"), work_dir, "known")
    more = _compared(_with_a_chance(met, settings.similarity), shingles, settings.similarity, f"{work_dir}/second").where("alike")
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more.select("a", "b")), f"{work_dir}/all-classes")
    classes = originals.join(roots, F.col("original") == F.col("node"), "left").select("content", F.coalesce("root", "original").alias("class_id"))
    members = features.select("doc_id", "content").join(classes, "content", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    members = storage.save_and_read(members, work_dir, "members")
    return members.join(members.groupBy("class_id").agg(F.count("*").alias("class_size")), "class_id").select("doc_id", "class_id", "class_size")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole documents table."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"), storage.scratch_dir(spark, "near-duplicates"))
