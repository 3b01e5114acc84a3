"""Web pages in WARC files, and one index of all captures, ordered by URL and time.

Each writing task makes one archive and the sorted run of its captures.  The
runs are merged externally: a range of the index receives its slice of every run,
and a tree of losers picks the next capture with one comparison for each level.
Payloads that were stored before become revisit records, which name the record
that holds the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm import words as W
from fleetcast.llm.shared_files import new_file, open_file

LEAST_SHARED = 1000
# Most captures that a task merges, and most bytes of records that it reads back.
MERGED_CAPTURES = 1 << 17
READ_BYTES = 1 << 27
ARCHIVE_BYTES = 1 << 23
FIRST_CAPTURE = dt.datetime(2020, 1, 1)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "url_key string, captured long, page_id long, run long, place long, path string, offset long, size long"


def url_key(url: str | None) -> str:
    """The URL in the order by which captures are sorted: host from its top domain down, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _record(page_id: int | None, url: str, captured: int, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {(FIRST_CAPTURE + dt.timedelta(seconds=captured)).isoformat()}Z",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '')}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_archives(pages: DataFrame, work_dir: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write a record for each row of page_id, url, captured (seconds) and html; return the sorted runs.

    Of records with the same payload of at least `least_shared` bytes, that with
    the largest page_id holds it and the others revisit it.  Null html is an
    empty payload.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("captured").cast("long").alias("captured"), payload.alias("payload"))
    digests = pages.where(F.length("payload") >= least_shared).select("page_id", F.sha1("payload").alias("digest"))
    digests = storage.save_and_read(digests, work_dir, "digests")
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(holders, "digest").where("page_id < refers_to").groupBy("page_id", "digest").agg(F.max("refers_to").alias("refers_to"))
    shared = F.when(F.length("payload") >= least_shared, F.sha1("payload"))
    typed = pages.withColumn("digest", shared).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "captured", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, entries, archive, path = TaskContext.get().partitionId(), [], None, ""
        for batch in W.slices(batches, "payload"):
            for row in batch.to_pylist():
                if archive is None:
                    archive, path = (opened := new_file(f"{work_dir}/archives", f"{run:06d}.warc.gz")).__enter__()
                record = _record(row["page_id"], row["url"], row["captured"] or 0, row["payload"], row["refers_to"])
                entries.append((url_key(row["url"]), row["captured"] or 0, row["page_id"], path, archive.tell(), len(record)))
                archive.write(record)
                if archive.tell() >= ARCHIVE_BYTES:
                    opened.__exit__(None, None, None)
                    archive = None
        if archive is not None:
            opened.__exit__(None, None, None)
        entries.sort(key=lambda e: (e[0], e[1], -1 if e[2] is None else e[2]))
        schema = pa.schema([(n, pa.string() if kind == "string" else pa.int64()) for n, kind in (f.split() for f in _INDEX.split(", "))])
        for k in range(0, len(entries), 1 << 14):
            rows = [dict(zip(schema.names, (*e[:3], run, place, *e[3:]))) for place, e in enumerate(entries[k : k + (1 << 14)], k)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return storage.save_and_read(typed.mapInArrow(write, _INDEX), work_dir, "runs")


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a tree of losers; equal items keep the order of their lists.

    Each inner node remembers the run that lost the match there.  When the
    winner's next item enters, only the matches on its path are played again.
    """
    size = max(1, len(runs))
    at = [0] * size
    end = (True,)

    def head(run: int) -> tuple:
        return (False, runs[run][at[run]], run) if run < len(runs) and at[run] < len(runs[run]) else end + ((), run)

    heads = [head(run) for run in range(size)]
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while not heads[best][0]:
        yield heads[best][1]
        at[best] += 1
        heads[best] = head(best)
        node = (best + size) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _tasks(df: DataFrame, amount: int, most: int) -> int:
    """Tasks for an amount of work, of which one task may have `most`; a smaller amount still keeps all cores busy."""
    return 1 + max(amount // most, min(df.sparkSession.sparkContext.defaultParallelism, 128 * amount // most))


def merge_runs(runs: DataFrame) -> DataFrame:
    """One index of all captures: by url_key, captured and page_id, in the order of `part` and `position`.

    The ranges are cut by the whole key, so a URL with very many captures spreads
    over several.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: list[list[tuple]] = []
        last = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["run"] != last:
                    slices.append([])
                    last = row["run"]
                slices[-1].append((row["url_key"], row["captured"], -1 if row["page_id"] is None else row["page_id"], row["path"], row["offset"], row["size"]))
        part, rows = TaskContext.get().partitionId(), []
        names = ["url_key", "captured", "page_id", "path", "offset", "size", "part", "position"]
        schema = pa.schema([(n, pa.string() if n in ("url_key", "path") else pa.int64()) for n in names])
        for position, capture in enumerate(merged(slices)):
            rows.append(dict(zip(names, (*capture[:2], None if capture[2] < 0 else capture[2], *capture[3:], part, position))))
            if len(rows) == 1 << 14:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    parts = _tasks(runs, runs.count(), MERGED_CAPTURES)
    ranges = runs.repartitionByRange(parts, "url_key", "captured", "page_id").sortWithinPartitions("run", "place")
    return ranges.mapInArrow(merge, "url_key string, captured long, page_id long, path string, offset long, size long, part long, position long")


def _parsed(record: bytes) -> dict:
    """What a record says of its page; the payload's size and digest are those of the full payload."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, rest = block.partition(b"\r\n\r\n")
    page = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        payload = rest[: len(rest) - 4]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that an index lists: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    schema = pa.schema([(n, pa.string() if n in ("payload_digest", "record_type") else pa.int64()) for n in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, file = row["path"], open_file(row["path"])
                rows.append(_parsed(file.read_at(row["size"], row["offset"])))
            yield pa.RecordBatch.from_pylist(rows, schema)

    # The index rows say little of the work behind them, so tasks are dealt by the size of the records.
    parts = _tasks(index, index.agg(F.sum("size")).first()[0] or 0, READ_BYTES)
    places = index.select("path", "offset", "size").repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table, merge the index, and read every record back.

    The table has no capture times; pages are taken to be captured one a second,
    in the order of page_id.
    """
    work_dir = storage.scratch_dir(spark, "archives")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html", F.col("page_id").alias("captured"))
    index = storage.save_and_read(merge_runs(write_archives(pages, work_dir)), work_dir, "index")
    return read_archives(index)
