"""Nearest neighbours by largest inner product, from a forest of sorted hash strings.

Each tree of a forest draws hyperplanes; on which side of them a vector lies is its
hash string of 64 bits.  A tree is nothing but the sorted array of its strings: the
rows that share a prefix with a query stand next to each other.  A search finds the
longest prefixes that match anywhere, then shortens them in all trees at once until
the rows below them are as many as wanted, and ranks those rows by inner product.

Rows are spread over shards by a hash of their id.  Each task holds one shard and
its forest and reads the queries from storage in batches, so no task holds all
queries or more than one shard.  How many rows a search wants is found for each
shard from some of its rows, whose true neighbours are known by comparison with the
whole shard: few where vectors form tight groups, many where all are about equally
far apart.

Longer vectors have larger inner products.  Rows therefore get one more component
that brings them all to the length of the longest, and queries a zero: the angle
between the two then orders rows as the inner product does.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm.shared_files import open_file

BITS = 64


@dataclass(frozen=True)
class ForestSettings:
    """Neighbours of each query, trees, recall aimed at within a shard, rows that measure it, most rows of a shard, and the seed."""

    neighbours: int = 20
    trees: int = 16
    recall: float = 0.95
    measured: int = 200
    shard_rows: int = 65536
    seed: int = 1


class Forest:
    """Sorted hash strings of some rows; `longest` is the greatest length of any vector in the table."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, settings: ForestSettings):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.settings = ids[order], vectors[order], settings
        rng = np.random.default_rng(settings.seed)
        self.planes = [rng.standard_normal((vectors.shape[1] + 1, BITS)) for _ in range(settings.trees)]
        missing = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", self.vectors, self.vectors), 0))
        self.strings = self.hashed(self.vectors, missing)
        self.order = np.argsort(self.strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(self.strings, self.order, axis=1)
        self.wanted = self._enough()

    def hashed(self, vectors: np.ndarray, added: np.ndarray | float = 0.0) -> np.ndarray:
        """The hash string of each vector in each tree, first bit highest."""
        weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1]
        sides = (vectors @ planes[:-1] + np.multiply.outer(np.broadcast_to(added, len(vectors)), planes[-1]) > 0 for planes in self.planes)
        return np.stack([(side * weights).sum(axis=1, dtype=np.uint64) for side in sides])

    def below(self, strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows that share the first `lengths` bits with each string begin and end in each tree."""
        rest = np.where(lengths > 0, (np.uint64(1) << (BITS - np.maximum(lengths, 1)).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
        found = [(np.searchsorted(tree, s & ~rest), np.searchsorted(tree, s | rest, side="right")) for tree, s in zip(self.sorted, strings)]
        return np.stack([a for a, _ in found]), np.stack([b for _, b in found])

    def ascended(self, strings: np.ndarray, wanted: int) -> np.ndarray:
        """The longest prefix length, the same in all trees, that leaves each query at least `wanted` entries, or all."""
        low, high = np.zeros(strings.shape[1], np.int64), np.full(strings.shape[1], BITS)
        while (low < high).any():
            middle = (low + high + 1) // 2
            first, last = self.below(strings, middle)
            enough = (last - first).sum(axis=0) >= wanted
            low, high = np.where(enough, middle, low), np.where(enough, high, middle - 1)
        return low

    def _enough(self) -> int:
        """The least number of entries, by doubling, that finds the true neighbours of some rows often enough."""
        some = np.unique(np.linspace(0, len(self.ids) - 1, self.settings.measured).astype(np.int64))
        scores = self.vectors[some] @ self.vectors.T
        scores[np.arange(len(some)), some] = -np.inf
        k = min(self.settings.neighbours, len(self.ids) - 1)
        wanted = self.settings.neighbours * self.settings.trees
        if k < 1:
            return wanted
        true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        strings = self.hashed(self.vectors[some])
        differing = strings[:, :, None] ^ self.strings[:, true]
        while wanted < self.sorted.size:
            lengths = self.ascended(strings, wanted)
            shift = (BITS - np.maximum(lengths, 1)).astype(np.uint64)[None, :, None]
            met = ((differing >> shift) == 0).any(axis=0) | (lengths == 0)[:, None]
            if met.mean() >= self.settings.recall:
                break
            wanted *= 2
        return wanted

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the nearest rows found, without its own, and their inner products; ties go to the smaller id."""
        strings = self.hashed(vectors)
        first, last = self.below(strings, self.ascended(strings, self.wanted))
        for q in range(len(ids)):
            met = np.zeros(len(self.ids), bool)
            for tree, a, b in zip(self.order, first[:, q], last[:, q]):
                met[tree[a:b]] = True
            met = np.flatnonzero(met & (self.ids != ids[q]))
            scores = np.einsum("ij,j->i", self.vectors[met], vectors[q])
            if len(met) > self.settings.neighbours:
                least = -np.partition(-scores, self.settings.neighbours - 1)[self.settings.neighbours - 1]
                met, scores = met[scores >= least], scores[scores >= least]
            best = np.argsort(-scores, kind="stable")[: self.settings.neighbours]
            yield self.ids[met[best]], scores[best]


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return batch.column("vec_id").to_numpy(zero_copy_only=False), vectors.reshape(len(batch), -1)


def _searched(query_files: list[str], longest: float, settings: ForestSettings) -> Callable:
    """A function for mapInArrow: the nearest rows of a task's shard to every query."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [_read(batch) for batch in batches if len(batch)]
        if not read:
            return
        forest = Forest(np.concatenate([x for x, _ in read]), np.concatenate([x for _, x in read]), longest, settings)
        del read
        for path in query_files:
            with open_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(1024, columns=["vec_id", "embedding"]):
                    ids, vectors = _read(batch)
                    found = list(forest.search(ids, vectors))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, [len(x) for x, _ in found])), pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([x for _, x in found]))],
                        ["query_id", "vec_id", "score"],
                    )

    return searched


def taking_part(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be searched, one for each vec_id.

    Vectors that are null, empty or zero or hold a null or non-finite component,
    and rows without a vec_id, take no part.  Of rows with the same vec_id the
    smallest vector counts.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return rows.where(whole & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(embeddings: DataFrame, is_query: str, work_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The nearest rows found for each row for which the SQL condition `is_query` on vec_id holds.

    The columns are query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id.  `embeddings` needs the columns
    vec_id and embedding, with vectors of one length; others are ignored.  Rows that
    :func:`taking_part` leaves out are neither queries nor found.  A query with fewer
    other rows than neighbours gets them all, and an empty table gives an empty
    result.  Intermediate tables go to `work_dir`.
    """
    rows = storage.save_and_read(taking_part(embeddings), work_dir, "vectors")
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = rows.agg(F.count("*"), F.sqrt(F.max(squared))).first()
    queries = storage.save_and_read(rows.where(is_query), work_dir, "queries")
    parallel = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / 2048))
    shards = max(1, parallel, math.ceil(count / settings.shard_rows))
    search = _searched(queries.inputFiles(), longest or 0.0, settings)
    found = rows.repartition(shards, "vec_id").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= settings.neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of each one whose vec_id is divisible by 20."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(embeddings, "vec_id % 20 = 0", storage.scratch_dir(spark, "neighbours"))
