"""Working shifts: a taxi's trips between two long rests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.schema import END, START


def _hours(interval: Column) -> Column:
    """A day-time interval as hours; timestamps without a zone are never moved to one."""
    part = lambda name: F.extract(F.lit(name), interval).cast("double")
    return part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600


def _earlier_end(*keys: str) -> Column:
    """The latest end among the rows that start before."""
    return F.max("end").over(Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))


def _running(begins: Column, *keys: str) -> Column:
    """Number rows by how many of `begins` came up to them."""
    return F.sum(F.when(begins, 1).otherwise(0)).over(Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))


def taxi_shifts(clean: DataFrame, rest_hours: float = 8.0) -> DataFrame:
    """One row per taxi and shift, with its trips, revenue and hours on the road.

    A rest of at least ``rest_hours`` without a running trip ends a shift.  A trip
    whose end is missing or before its start ends where it starts.  Revenue per hour
    is null for a shift without duration.

    Trips are first joined to busy stretches within each taxi's day, so what is
    ordered for a whole taxi is stretches of time, however many trips it has.
    """
    trips = clean.select("taxi_id", F.to_date(START).alias("day"), F.col(START).alias("start"), F.greatest(START, END).alias("end"), "trip_total")
    of_day = trips.withColumn("before", _earlier_end("taxi_id", "day"))
    stretches = (
        of_day.withColumn("stretch", _running(F.col("before").isNull() | (F.col("start") > F.col("before")), "taxi_id", "day"))
        .groupBy("taxi_id", "day", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("revenue"))
        .withColumn("before", _earlier_end("taxi_id"))
    )
    rested = F.col("start") - F.col("before") >= F.make_dt_interval(secs=F.lit(rest_hours * 3600))
    busy = F.greatest(F.col("end"), F.col("before")) - F.greatest(F.col("start"), F.col("before"))
    shifts = (
        stretches.withColumn("shift", _running(rested, "taxi_id"))
        .groupBy("taxi_id", "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.sum(_hours(busy)).alias("busy_hours"),
        )
    )
    on_duty = _hours(F.col("shift_end") - F.col("shift_start"))
    return shifts.select("taxi_id", "shift_start", "shift_end", "trips", "revenue", "busy_hours", F.try_divide("revenue", on_duty).alias("revenue_per_hour"))
