"""Continuous ingest of trip CSV export files with Structured Streaming.

New files in a landing folder are picked up as they arrive (oldest first).
Progress lives in each query's checkpoint, so a stopped job resumes where
it left off:

* append-only outputs (loaded trips, quarantine, flagged trips) use the
  Parquet file sink, which commits each micro-batch exactly once;
* running aggregates (per-trip dedup state, per taxi-month revenue) keep
  their state in the state store and write each micro-batch's updated rows
  to ``batch_id=<n>`` of a changelog folder with overwrite, so a replayed
  batch replaces itself; :func:`latest_rows` reads the current result.

Landing files carry a header; the declared header order is validated
against every file (``enforceSchema=false``), so a file with another
layout fails loudly instead of loading values under the wrong names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.fares import FareRule, Tariff
from fleetcast.operators.cleaning import fare_rule_flags
from fleetcast.schema import CSV_HEADERS
from fleetcast.sources import exports

# Column layout of a landing export file, as (snake_case name, CSV header).
EXPORT_LAYOUT = [
    ("trip_id", "Trip ID"),
    ("taxi_id", CSV_HEADERS["taxi_id"]),
    ("trip_start_timestamp", CSV_HEADERS["trip_start_timestamp"]),
    ("trip_end_timestamp", CSV_HEADERS["trip_end_timestamp"]),
    ("trip_seconds", CSV_HEADERS["trip_seconds"]),
    ("trip_miles", CSV_HEADERS["trip_miles"]),
    ("pickup_community_area", "Pickup Community Area"),
    ("fare", CSV_HEADERS["fare"]),
    ("tips", CSV_HEADERS["tips"]),
    ("tolls", CSV_HEADERS["tolls"]),
    ("extras", CSV_HEADERS["extras"]),
    ("trip_total", CSV_HEADERS["trip_total"]),
    ("payment_type", CSV_HEADERS["payment_type"]),
    ("company", CSV_HEADERS["company"]),
    ("pickup_centroid_latitude", CSV_HEADERS["pickup_centroid_latitude"]),
    ("pickup_centroid_longitude", CSV_HEADERS["pickup_centroid_longitude"]),
    ("dropoff_centroid_latitude", CSV_HEADERS["dropoff_centroid_latitude"]),
    ("dropoff_centroid_longitude", CSV_HEADERS["dropoff_centroid_longitude"]),
]
RAW_COLUMNS = [name for name, _ in EXPORT_LAYOUT]


def read_export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw export rows (all text, snake_case names) plus ``source_file``, as a stream."""
    schema = T.StructType([T.StructField(h, T.StringType()) for _, h in EXPORT_LAYOUT])
    reader = (
        spark.readStream.format("csv")
        .schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing)
    return raw.select(
        *[F.col(f"`{h}`").alias(n) for n, h in EXPORT_LAYOUT], F.col("_metadata.file_name").alias("source_file")
    )


CONSTRAINTS = "spark.sql.constraintPropagation.enabled"


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query with constraint propagation off for that query only.

    Every micro-batch is planned again, and inferring constraints over the
    wide parsing projection under the code-table join grows combinatorially.
    A streaming query keeps a copy of the session settings taken at start, so
    the session's own value is restored right after.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    previous = spark.conf.get(CONSTRAINTS, "true")
    spark.conf.set(CONSTRAINTS, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(CONSTRAINTS, previous)


@dataclass
class StreamPaths:
    """Output and checkpoint folders of one streaming ingest."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_trip_ingest(
    spark: SparkSession, landing: str, codes: DataFrame, paths: StreamPaths, available_now: bool = False
) -> list[StreamingQuery]:
    """Stream loaded trips (partitioned by year and month) and quarantined rows to Parquet."""
    parsed = exports.parse_exports(read_export_stream(spark, landing))
    loaded = exports.load_rows(parsed, codes)
    q1 = _run(
        spark,
        loaded.writeStream.format("parquet")
        .option("path", paths.out("trips"))
        .option("checkpointLocation", paths.checkpoint("trips"))
        .partitionBy("year", "month")
        .outputMode("append"),
        available_now,
    )
    q2 = _run(
        spark,
        exports.rejects(parsed)
        .writeStream.format("parquet")
        .option("path", paths.out("rejects"))
        .option("checkpointLocation", paths.checkpoint("rejects"))
        .outputMode("append"),
        available_now,
    )
    return [q1, q2]


def start_fare_flags(
    spark: SparkSession,
    landing: str,
    codes: DataFrame,
    rules: list[FareRule],
    paths: StreamPaths,
    tariff: Tariff = Tariff(),
    available_now: bool = False,
) -> StreamingQuery:
    """Stream loaded trips with fare-model columns and the rule flag."""
    loaded = exports.load_rows(exports.parse_exports(read_export_stream(spark, landing)), codes)
    flagged = fare_rule_flags(loaded, rules, tariff)
    return _run(
        spark,
        flagged.writeStream.format("parquet")
        .option("path", paths.out("fare_flags"))
        .option("checkpointLocation", paths.checkpoint("fare_flags"))
        .outputMode("append"),
        available_now,
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _start_changelog(updates: DataFrame, paths: StreamPaths, name: str, available_now: bool) -> StreamingQuery:
    return _run(
        updates.sparkSession,
        updates.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(paths.out(name)))
        .option("checkpointLocation", paths.checkpoint(name)),
        available_now,
    )


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current result of a changelog folder: for each key, the row of its latest batch."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", "batch_id")


def start_dedup(spark: SparkSession, landing: str, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Per trip id: the row from the smallest source file name and the number of copies.

    The state holds one small aggregate per trip id seen, across restarts;
    no row is dropped for lateness.
    """
    raw = read_export_stream(spark, landing)
    others = [c for c in RAW_COLUMNS if c != "trip_id"]
    agg = raw.groupBy("trip_id").agg(
        F.min(F.struct("source_file", *others)).alias("__first"), F.count(F.lit(1)).alias("copies")
    )
    updates = agg.select(
        "trip_id",
        *[F.col(f"__first.{c}").alias(c) for c in others],
        F.col("__first.source_file").alias("first_source_file"),
        F.col("copies").cast("bigint"),
    )
    return _start_changelog(updates, paths, "dedup", available_now)


def start_monthly_revenue(
    spark: SparkSession, landing: str, codes: DataFrame, paths: StreamPaths, available_now: bool = False
) -> StreamingQuery:
    """Running trips and revenue per taxi and month of loaded rows; late rows still count."""
    loaded = exports.load_rows(exports.parse_exports(read_export_stream(spark, landing)), codes)
    agg = loaded.groupBy("taxi_id", "year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.coalesce(F.sum("trip_total"), F.lit(0.0)).alias("revenue")
    )
    return _start_changelog(agg, paths, "monthly_revenue", available_now)


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising their error if any."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
