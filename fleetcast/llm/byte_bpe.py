"""Byte-level BPE encoding and decoding of whole document columns.

Texts are split by `pretokens`, and the pieces that a task has not met before
are merged together, in numpy: each round finds, for every piece, the pair of
neighbouring tokens with the lowest rank and joins it.  The ids are those that
tiktoken gives for the same rank file.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import words as W
from fleetcast.llm.pretokens import Lookup, PieceIds

RANK_FILE = "byte_bpe_50k.tiktoken"
LONG_PIECE = 200
_NO_PAIR = np.int64(1) << 62


def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token of a rank file, by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class Merges:
    """Joins the bytes of pieces into tokens, lowest rank first."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ids[t[:k]], ids[t[k:]]): i for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        self.pairs = pairs
        self.ranks = Lookup(max(10, (4 * len(pairs)).bit_length()))
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        self.ranks.add(self._key(left, right), np.array(list(pairs.values()), np.int32))

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return W.mixed(((left << 32) | right).astype(np.uint64) + np.uint64(1))

    def _long(self, tokens: list[int]) -> list[int]:
        """Merge one long piece with a heap of pairs, in time n log n."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(rank, k, pair) for k, pair in enumerate(zip(tokens, tokens[1:])) if (rank := self.pairs.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k, pair = heapq.heappop(heap)
            right = after[k]
            if tokens[k] != pair[0] or right >= len(tokens) or tokens[right] != pair[1]:
                continue
            tokens[k], tokens[right], after[k] = rank, -1, after[right]
            if after[k] < len(tokens):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(tokens) and (found := self.pairs.get((tokens[a], tokens[b]))) is not None:
                    heapq.heappush(heap, (found, a, (tokens[a], tokens[b])))
        return [t for t in tokens if t >= 0]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces end to end, and how many each piece has."""
        sizes = ends - starts
        owners = np.repeat(np.arange(len(sizes)), sizes)
        tokens = self.bytes[data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owners))]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        if (sizes > LONG_PIECE).any():
            long = np.isin(owners, np.flatnonzero(sizes > LONG_PIECE))
            for piece in np.flatnonzero(sizes > LONG_PIECE):
                merged = np.array(self._long(tokens[owners == piece].tolist()), np.int64)
                done.append((np.full(len(merged), piece), merged))
            owners, tokens = owners[~long], tokens[~long]
        while len(tokens):
            same = owners[1:] == owners[:-1]
            ranks = np.full(len(tokens), -1, np.int64)
            ranks[:-1][same] = self.ranks.find(self._key(tokens[:-1][same], tokens[1:][same]))
            pairs = np.where(ranks < 0, _NO_PAIR, (ranks << 32) | np.arange(len(tokens)))
            heads = np.flatnonzero(np.append(True, ~same))
            best = np.minimum.reduceat(pairs, heads)
            ready = best == _NO_PAIR
            lengths = np.diff(np.append(heads, len(tokens)))
            kept = np.repeat(~ready, lengths)
            done.append((owners[~kept], tokens[~kept]))
            joined = best[~ready] & 0xFFFFFFFF
            tokens[joined] = best[~ready] >> 32
            kept[joined + 1] = False
            owners, tokens = owners[kept], tokens[kept]
        owners, tokens = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*done)) or [(), ()]))
        order = np.argsort(owners, kind="stable")
        return tokens[order], np.bincount(owners, minlength=len(sizes))


def id_arrays(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> PieceIds:
    """The cache of pieces; a Python worker keeps it for its next tasks."""
    return PieceIds(Merges(read_ranks(rank_file)))


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (array of int) of each row's whole text; a null text has no ids.

    Special tokens get no treatment of their own: their strings are ordinary
    text.  Every executor reads `rank_file` by itself, so the path must be one
    that all machines have.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _encoder(rank_file)
        for batch in W.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_arrays(*cache.texts(*W.utf8(batch.column("text"))))], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The columns doc_id and ids, and content (binary): the bytes that the ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(rank_file)
        joined, lengths = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        places = np.cumsum(lengths) - lengths
        for batch in batches:
            at = 0
            while at < len(batch):
                part = batch.slice(at, 256)
                at += len(part)
                column = part.column("ids")
                ids, counts = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
                sizes = lengths[ids]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                content = joined[np.repeat(places[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
                offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), column, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]).cast(pa.binary())],
                    ["doc_id", "ids", "content"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, content binary")


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Digests by which encodings can be compared: of each document's ids and of the text decoded from them.

    ids_sha256 is that of the decimal ids joined by one space, decoded_sha256
    that of the decoded bytes.
    """
    coded = decode(encode(documents, rank_file), rank_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole documents table with the 50k byte-level vocabulary."""
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_file)
