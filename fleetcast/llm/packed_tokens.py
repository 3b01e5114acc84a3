"""Token ids of a corpus in bit-packed files with random access.

Each id takes as many bits as the largest id of the vocabulary needs.  Blocks of
64 ids fill whole 64-bit words, so numpy packs and unpacks many blocks at once
and any id can be reached without reading those before it.

A file holds, in this order: the packed segments; 64-bit little-endian arrays of
each segment's place in the file and number of ids, and of each document's id
and number of ids; and four 64-bit numbers: bits per id, segments, documents,
and the mark that ends every such file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm import words as W
from fleetcast.llm.pretokens import PieceIds
from fleetcast.llm.shared_files import new_file, open_file

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 64
_MARK = int.from_bytes(b"packedid", "little")


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids into 64-bit words; the last block is filled up with zeros."""
    blocks = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint64)
    blocks.ravel()[: len(ids)] = ids
    packed = np.zeros((len(blocks), bits), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        packed[:, word] |= blocks[:, k] << np.uint64(shift)
        if shift + bits > 64:
            packed[:, word + 1] |= blocks[:, k] >> np.uint64(64 - shift)
    return packed.ravel()


def unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    """The ids in some whole blocks of packed words."""
    packed = packed.reshape(-1, bits)
    ids = np.empty((len(packed), BLOCK), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        ids[:, k] = packed[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            ids[:, k] |= packed[:, word + 1] << np.uint64(64 - shift)
    return (ids & np.uint64((1 << bits) - 1)).astype(np.uint32).ravel()


class PackedFile:
    """Reads one file; only its tables are held in memory."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        self.bits, segments, documents, mark = np.frombuffer(self.file.read_at(32, size - 32), "<i8").tolist()
        if mark != _MARK:
            raise ValueError(f"not a file of packed ids: {path}")
        tables = np.frombuffer(self.file.read_at(16 * (segments + documents), size - 32 - 16 * (segments + documents)), "<i8")
        self.places, self.sizes, self.doc_ids, self.counts = np.split(tables, [segments, 2 * segments, 2 * segments + documents])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.starts = np.cumsum(self.counts) - self.counts

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from number `start` to before `stop` of this file."""
        parts = [np.zeros(0, np.uint32)]
        for k in range(max(0, int(np.searchsorted(self.firsts, start, side="right")) - 1), len(self.sizes)):
            if self.firsts[k] >= stop:
                break
            a, b = max(0, start - int(self.firsts[k])), min(stop - int(self.firsts[k]), int(self.sizes[k]))
            if a < b:
                block = a // BLOCK
                words = self.file.read_at(8 * self.bits * (-(-b // BLOCK) - block), int(self.places[k]) + 8 * self.bits * block)
                parts.append(unpack(np.frombuffer(words, "<u8"), self.bits)[a - block * BLOCK : b - block * BLOCK])
        return np.concatenate(parts)


class LibraryPieces:
    """Encodes pieces with the BPE model of the tokenizers library."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self.tokenizer.get_vocab_size()
        # Byte-level vocabularies write each byte as a character: printable ones as themselves, others from 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = iter(range(256, 512))
        self.shown = "".join(chr(b if b in shown else next(others)) for b in range(256))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, encode = data.tobytes().decode("latin-1").translate(self.shown), self.tokenizer.model.tokenize
        found = [[token.id for token in encode(text[a:b])] for a, b in zip(starts.tolist(), ends.tolist())]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> tuple[PieceIds, int]:
    """The cache of pieces and the bits per id; a Python worker keeps them for its next tasks."""
    encode = LibraryPieces(tokenizer_file)
    return PieceIds(encode), max(1, (encode.size - 1).bit_length())


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Encode documents and write their ids to files below `folder`, by ascending doc_id.

    Each text is followed by the id 0; a null text is empty, and rows with the
    same doc_id follow each other in the order of their texts.  The result has a
    row for each file: part (their order), path and ids (how many it holds).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (cache, bits), part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        places, sizes, doc_ids, counts = [], [], [], []
        with new_file(folder, f"{part:06d}.ids") as (out, path):
            for batch in W.slices(batches, "text"):
                ids, offsets = cache.texts(*W.utf8(batch.column("text")))
                ids = np.insert(ids, offsets[1:], END_ID)
                places.append(out.tell())
                sizes.append(len(ids))
                doc_ids.append(batch.column("doc_id").to_numpy())
                counts.append(np.diff(offsets) + 1)
                out.write(pack(ids, bits).astype("<u8").tobytes())
            for table in ([places], [sizes], doc_ids, counts, [[bits, len(places), sum(map(len, doc_ids)), _MARK]]):
                for values in table:
                    out.write(np.asarray(values, "<i8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([path]), pa.array([sum(sizes)], pa.int64())], ["part", "path", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return storage.save_and_read(ordered.mapInArrow(write, "part long, path string, ids long"), folder, "parts")


def read_tokens(parts: DataFrame, schema: str, columns: Callable[[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]], pa.RecordBatch]) -> DataFrame:
    """Read files back; `columns` gets the id, start, length and token ids of some documents at a time.

    Starts count the ids of all documents before, over all files.
    """
    totals = parts.withColumn("before", F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    files = totals.select("path", F.coalesce("before", F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = PackedFile(row["path"])
                ends, at = file.starts + file.counts, 0
                while at < len(ends):
                    stop = max(at + 1, int(np.searchsorted(ends, file.starts[at] + W.SLICE_BYTES, side="right")))
                    ids = file.ids(int(file.starts[at]), int(ends[stop - 1]))
                    each = np.split(ids, (ends[at : stop - 1] - file.starts[at]).astype(int))
                    yield columns(file.doc_ids[at:stop], file.starts[at:stop] + row["before"], file.counts[at:stop], each)
                    at = stop

    # A number of its own keeps Spark from joining these few short rows into one task.
    return files.repartition(max(1, parts.count())).mapInArrow(read, schema)


def token_checksums(parts: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document, as its file has them.

    ids_crc32 is the checksum of the ids as little-endian unsigned 32-bit numbers.
    """

    def columns(doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: list[np.ndarray]) -> pa.RecordBatch:
        sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
        return pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(parts, "doc_id long, start long, n_tokens long, ids_crc32 long", columns)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of the whole documents table to packed files and read them back."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return token_checksums(write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), storage.scratch_dir(spark, "tokens"), tokenizer_file))
