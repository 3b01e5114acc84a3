"""The typed trip store: a Parquet table of trips partitioned by year and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.schema import START


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _day(text: str) -> dt.date:
    return dt.datetime.strptime(str(text), "%Y%m%d").date()


def range_predicate(year: int | None = None, start: str | None = None, end: str | None = None, end_of_day: bool = True):
    """Predicate on the trip start for a year, or for ``YYYYMMDD`` day bounds.

    A year wins over day bounds and covers 1 January to 31 December.  The
    start bound is inclusive from 00:00:00; by default the end bound keeps
    the whole end day, and with ``end_of_day=False`` only up to 00:00:00 of
    it.  A missing bound leaves that side open.  The bounds are plain
    timestamp literals, so Parquet row groups are skipped by their statistics.
    """
    ts = F.col(START)
    if year is not None:
        lo = dt.datetime(int(year), 1, 1)
        hi = dt.datetime(int(year) + 1, 1, 1)
        return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(dt.datetime.combine(_day(start), dt.time())).cast("timestamp_ntz"))
    if end is not None:
        end_day = dt.datetime.combine(_day(end), dt.time())
        if end_of_day:
            cond = cond & (ts < F.lit(end_day + dt.timedelta(days=1)).cast("timestamp_ntz"))
        else:
            cond = cond & (ts <= F.lit(end_day).cast("timestamp_ntz"))
    return cond


def load_range(trips: DataFrame, year: int | None = None, start: str | None = None, end: str | None = None, end_of_day: bool = True) -> DataFrame:
    """Trips whose start lies in the range (see :func:`range_predicate`).

    When the store is partitioned by ``year``/``month`` those columns are
    filtered too, so whole partitions are pruned.
    """
    pred = range_predicate(year, start, end, end_of_day)
    if year is not None and "year" in trips.columns:
        pred = pred & (F.col("year") == int(year))
    return trips.where(pred)


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of the trip start, the store's partition columns."""
    return df.withColumn("year", F.year(START).cast("int")).withColumn("month", F.month(START).cast("int"))
