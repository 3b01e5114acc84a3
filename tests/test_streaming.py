"""Streaming ingest resumes from its checkpoint without losing or repeating rows.

All rows here are made up for the test.
"""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from fleetcast.streaming import exports_stream as es

RAW_ID = "ab" * 64


def _row(trip_id, raw=RAW_ID, start="01/15/2017 10:15:00 AM", total="$14.25", fare="$11.25"):
    values = {n: "" for n in es.RAW_COLUMNS}
    values.update(
        trip_id=trip_id, taxi_id=raw, trip_start_timestamp=start, trip_end_timestamp="01/15/2017 10:30:00 AM",
        trip_seconds="900", trip_miles="3.2", fare=fare, tips="$2.00", tolls="$0.00", extras="$1.00",
        trip_total=total, payment_type="Cash", company="Company 7",
    )
    return values


def _write(folder, name, rows, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pd.DataFrame(rows)[es.RAW_COLUMNS].rename(columns=dict(es.EXPORT_LAYOUT)).to_csv(path, index=False)
    os.utime(path, (stamp, stamp))


def test_ingest_resumes_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    codes = spark.createDataFrame([(7, RAW_ID)], "taxi_id long, raw_id string")
    paths = es.StreamPaths(os.path.join(root, "out"))
    _write(landing, "a.csv", [_row("t1"), _row("t2", raw="unknown"), _row("t3", total="$1,050.00")], 1_000_000)
    _write(landing, "b.csv", [_row("t4", start="12/30/2016 11:00:00 PM"), _row("t4", start="12/30/2016 11:00:00 PM")], 1_000_100)
    es.run_until_done(es.start_trip_ingest(spark, landing, codes, paths, available_now=True))
    trips = spark.read.parquet(paths.out("trips"))
    assert trips.count() == 3
    # A restart with one more file only adds that file's rows.
    _write(landing, "c.csv", [_row("t5", start="2/1/2017 1:00:00 PM")], 1_000_200)
    es.run_until_done(es.start_trip_ingest(spark, landing, codes, paths, available_now=True))
    es.run_until_done(es.start_trip_ingest(spark, landing, codes, paths, available_now=True))
    trips = spark.read.parquet(paths.out("trips"))
    assert trips.count() == 4
    assert sorted((r.year, r.month) for r in trips.select("year", "month").collect()) == [(2016, 12), (2016, 12), (2017, 1), (2017, 2)]
    rejects = spark.read.parquet(paths.out("rejects")).collect()
    assert [(r.trip_id, r.bad_column) for r in rejects] == [("t3", "trip_total")]


def test_running_revenue_and_dedup(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    codes = spark.createDataFrame([(7, RAW_ID)], "taxi_id long, raw_id string")
    paths = es.StreamPaths(os.path.join(root, "out"))
    _write(landing, "f1.csv", [_row("t1"), _row("t2", total="")], 1_000_000)
    _write(landing, "f2.csv", [_row("t1"), _row("t3", total="$5.00")], 1_000_100)
    es.run_until_done([es.start_monthly_revenue(spark, landing, codes, paths, available_now=True)])
    es.run_until_done([es.start_dedup(spark, landing, paths, available_now=True)])
    rev = es.latest_rows(spark, paths.out("monthly_revenue"), ["taxi_id", "year", "month"]).collect()
    assert [(r.taxi_id, r.year, r.month, r.trips, r.revenue) for r in rev] == [(7, 2017, 1, 4, 33.5)]
    dedup = {r.trip_id: r for r in es.latest_rows(spark, paths.out("dedup"), ["trip_id"]).collect()}
    assert dedup["t1"].copies == 2 and dedup["t1"].first_source_file == "f1.csv"
    assert dedup["t3"].first_source_file == "f2.csv"


def test_changelog_batch_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    write = es._changelog_writer(os.path.join(root, "log"))
    batch = spark.createDataFrame([(1, 10)], "k int, v int")
    write(batch, 0)
    write(batch.withColumn("v", F.lit(11)), 1)
    write(batch.withColumn("v", F.lit(11)), 1)
    rows = es.latest_rows(spark, os.path.join(root, "log"), ["k"]).collect()
    assert [(r.k, r.v) for r in rows] == [(1, 11)]
    assert spark.read.parquet(os.path.join(root, "log")).count() == 2
