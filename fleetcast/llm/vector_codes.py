"""Product codes of vectors, with codebooks fitted by ball k-means on all rows.

Components become integers, so that every distance, mean and tie is exact and the
result does not depend on how rows are spread.  Vectors are cut into parts, and
each part position has a codebook.  The parts assigned to an entry form a ball
around it.  Half the way to another entry and further, that entry may be nearer:

* entries more than two radii away can take no part of the ball;
* parts nearer to their entry than half its least distance to another (the core)
  stay, and where neither an entry nor one of its neighbours has moved, the whole
  ball stays without a look at it;
* the other parts lie in rings between those half distances, and are compared
  only with the neighbours whose ring they have reached.

Codes and distances are kept beside the vectors from one pass to the next.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage


@dataclass(frozen=True)
class CodeSettings:
    """Parts of a vector, entries of a codebook (256 at most), passes that move the entries, and integer steps per unit."""

    parts: int = 8
    entries: int = 16
    passes: int = 6
    steps: int = 4096


@dataclass
class Balls:
    """The entries of one part position, and what is known of the parts assigned to them.

    radius[i] is at least the distance of every part of entry i from it; None
    before the first assignment, when all parts count as entry 0's.
    """

    entries: list[list[int]]
    radius: list[int | None]
    moved: list[bool]
    neighbours: list[list[tuple[int, int]]] = field(default_factory=list)

    def __post_init__(self):
        """For each entry the others that can take parts from it, nearest first, with their squared distances."""
        for i, (a, radius) in enumerate(zip(self.entries, self.radius)):
            apart = sorted((sum((x - y) ** 2 for x, y in zip(a, b)), j) for j, b in enumerate(self.entries) if j != i)
            self.neighbours.append([(j, d) for d, j in apart if radius is None or d <= 4 * radius * radius])

    def stable(self, entry: int) -> bool:
        return self.radius[entry] is not None and not self.moved[entry] and not any(self.moved[j] for j, _ in self.neighbours[entry])


def assign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, balls: Balls) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each part, from those of the pass before; ties go to the lower index."""
    entries, codes, distances = np.array(balls.entries, np.int64), codes.copy(), distances.copy()
    held = [np.flatnonzero(codes == i) for i in range(len(entries))]
    for i, members in enumerate(held):
        if not len(members) or balls.stable(i):
            continue
        own = ((parts[members] - entries[i]) ** 2).sum(axis=1)
        best, code = own.copy(), np.full(len(members), i)
        ring = np.arange(len(members))
        for j, apart in balls.neighbours[i]:
            ring = ring[4 * own[ring].astype(np.float64) >= apart * (1 - 1e-9)]
            if not len(ring):
                break
            there = ((parts[members[ring]] - entries[j]) ** 2).sum(axis=1)
            nearer = (there < best[ring]) | ((there == best[ring]) & (j < code[ring]))
            best[ring[nearer]], code[ring[nearer]] = there[nearer], j
        codes[members], distances[members] = code, best
    return codes, distances


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _assigned(balls: list[Balls]) -> Callable:
    """A function for mapInArrow: the same rows with new codes and distances."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, codes, distances = (_matrix(batch.column(name), np.int64) for name in ("components", "codes", "distances"))
            parts = vectors.reshape(len(batch), len(balls), -1)
            for p, of_part in enumerate(balls):
                codes[:, p], distances[:, p] = assign(parts[:, p], codes[:, p], distances[:, p], of_part)
            ends = pa.array(np.arange(len(batch) + 1) * len(balls), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (codes, distances)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("vec_id", "label", "components")), *lists], ["vec_id", "label", "components", "codes", "distances"])

    return assigned


def _sums(parts: int, entries: int) -> Callable:
    """A function for mapInArrow: count, component sums and greatest distance of the parts of each entry, over all rows of a task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, far = np.zeros(parts * entries, np.int64), None, np.zeros(parts * entries, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors, codes, distances = (_matrix(batch.column(name), np.int64) for name in ("components", "codes", "distances"))
            vectors = vectors.reshape(len(batch) * parts, -1)
            key = (codes + np.arange(parts) * entries).ravel()
            total = np.zeros((parts * entries, vectors.shape[1]), np.int64) if total is None else total
            order = np.argsort(key, kind="stable")
            found, first = np.unique(key[order], return_index=True)
            total[found] += np.add.reduceat(vectors[order], first)
            np.maximum.at(far, key, distances.ravel())
            count += np.bincount(key, minlength=parts * entries)
        if total is not None:
            used = np.flatnonzero(count)
            ends = pa.array(np.arange(len(used) + 1) * total.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(far[used]), pa.ListArray.from_arrays(ends, pa.array(total[used].ravel()))], ["ball", "n", "far", "sums"])

    return sums


def _moved(rows: DataFrame, balls: list[Balls], width: int) -> list[Balls]:
    """Each entry moved to the mean of its parts, rounded down; one without parts stays."""
    entries = len(balls[0].entries)
    found = rows.mapInArrow(_sums(len(balls), entries), "ball long, n long, far long, sums array<long>")
    sums = [F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(width)]
    of_ball = {r["ball"]: r for r in found.groupBy("ball").agg(F.sum("n").alias("n"), F.max("far").alias("far"), *sums).collect()}
    result = []
    for p, before in enumerate(balls):
        new, radius = [], []
        for i, entry in enumerate(before.entries):
            r = of_ball.get(p * entries + i)
            new.append([int(r[f"s{k}"]) // r["n"] for k in range(width)] if r else entry)
            shift = sum((x - y) ** 2 for x, y in zip(new[-1], entry))
            radius.append((math.isqrt(r["far"]) + 1 if r else 0) + (math.isqrt(shift) + 1 if shift else 0))
        result.append(Balls(new, radius, [a != b for a, b in zip(new, before.entries)]))
    return result


def _components(embeddings: DataFrame, settings: CodeSettings) -> DataFrame:
    """vec_id, label and integer components of the rows whose vector is whole."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("v") > 0)
    # Up to here, the squared distance of two vectors fits in 64 bits.
    most = F.floor(F.sqrt(F.lit(2.0**61) / F.size("v")))
    fits = F.forall("v", lambda x: F.abs(x * settings.steps) < most)
    checked = F.when(fits, F.col("v")).otherwise(F.raise_error(F.lit("a component is too large for exact codes")).cast("array<double>"))
    return rows.where(whole).select("vec_id", "label", F.transform(checked, lambda x: F.floor(x * settings.steps).cast("int")).alias("components"))


def fit_codes(embeddings: DataFrame, work_dir: str, settings: CodeSettings = CodeSettings()) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of all rows, and the codebooks: for each part position its entries.

    `embeddings` needs the columns vec_id, embedding and label; others are ignored.
    The rows have vec_id, label, components, codes and distances (one of each for
    every part).  Rows whose vector is null, empty or holds a null or non-finite
    component are left out.  The entries start as the parts of the rows with the
    smallest distinct vec_ids (a null one comes last, and of rows with one vec_id
    the smallest vector counts); repeated rows each count in the means.  Without
    any row, the codebooks are empty.  All vectors must have the same length, a
    multiple of the number of parts, and components must be small enough for
    squared distances of 64 bits: else an error says so.  Only codebooks pass
    through the driver.  Intermediate tables go to `work_dir`.
    """
    rows = storage.save_and_read(_components(embeddings, settings), work_dir, "components")
    lengths = [r[0] for r in rows.select(F.size("components")).distinct().limit(2).collect()]
    if len(lengths) > 1 or any(n % settings.parts for n in lengths):
        raise ValueError(f"vectors must have one length that is a multiple of {settings.parts}, not {lengths}")
    first = rows.select(F.col("vec_id").alias("first_id")).distinct().orderBy(F.asc_nulls_last("first_id")).limit(settings.entries)
    start = rows.join(F.broadcast(first), F.col("vec_id").eqNullSafe(F.col("first_id"))).groupBy("vec_id").agg(F.min("components").alias("v")).orderBy(F.asc_nulls_last("vec_id")).collect()
    none = F.array_repeat(F.lit(0).cast("long"), settings.parts)
    rows = rows.select("*", none.alias("codes"), none.alias("distances"))
    if not start:
        return rows, [[] for _ in range(settings.parts)]
    width = lengths[0] // settings.parts
    balls = [Balls([r["v"][p * width : (p + 1) * width] for r in start], [None] * len(start), [True] * len(start)) for p in range(settings.parts)]
    for step in range(settings.passes + 1):
        rows = storage.save_and_read(rows.mapInArrow(_assigned(balls), rows.schema), work_dir, f"pass-{step}")
        if step < settings.passes:
            balls = _moved(rows, balls, width)
    return rows, [b.entries for b in balls]


def code_report(embeddings: DataFrame, work_dir: str, settings: CodeSettings = CodeSettings()) -> DataFrame:
    """Per row: its code in hexadecimal, its error (squared distance), the error of all rows with its label, and a digest of the codebooks."""
    rows, codebooks = fit_codes(embeddings, work_dir, settings)
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for entry in book for x in entry).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x)
    coded = rows.select("vec_id", "label", code.alias("code"), error.alias("error"))
    # Saved, the small table has a known size: Spark then joins it without moving the rows.
    labels = storage.save_and_read(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), work_dir, "labels")
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes of the whole embeddings table."""
    return code_report(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), storage.scratch_dir(spark, "vector-codes"))
