"""Jobs over the stored trip table: cleaning steps, flags and profiles.

Each function takes a Spark session and the folder holding the input tables
(``trip_log.parquet``, ``fare_rules.parquet``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.functions.calendar import daytime_flag as daytime_expr
from fleetcast.functions.calendar import is_federal_holiday
from fleetcast.functions.calendar import workday_flag as workday_expr
from fleetcast.functions.geo import trip_distance_miles
from fleetcast.operators import cleaning, profiles
from fleetcast.operators.features import monthly_revenue
from fleetcast.plans.cleaning_job import run_cleaning
from fleetcast.plans.common import Tables, rounded
from fleetcast.schema import CLEAN_COLUMNS, START, TRIP_COLUMNS
from fleetcast.sources.trip_store import load_range


def _monthly(clean: DataFrame) -> DataFrame:
    return rounded(monthly_revenue(clean).select("taxi_id", "month", F.col("trip_count").cast("bigint"), "total_sum"))


def monthly_clean_revenue(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """What each taxi earned in each month of ``year`` once bad trips are removed."""
    return _monthly(Tables(spark, tables_dir).clean_year(year))


def monthly_clean_revenue_unsaved(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """The same in one lazy plan that writes no tables; for small inputs and first looks."""
    t = Tables(spark, tables_dir)
    return _monthly(cleaning.clean_trips(load_range(t.trip_log, year=year), t.rules()).clean)


def _cleaning_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None):
    t = Tables(spark, tables_dir)
    return run_cleaning(t.trip_log, t.rules(), out_dir or storage.scratch_dir(spark, "cleaning"))


def clean_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning job over every year and return the clean trips it wrote."""
    return rounded(_cleaning_outputs(spark, tables_dir, out_dir).clean.select(*CLEAN_COLUMNS))


def cleaning_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows before and after each dropping step of the cleaning job, per year."""
    return rounded(_cleaning_outputs(spark, tables_dir, out_dir).audit.select(
        "year", "step_no", "step", "rows_before", "rows_after", "dropped_share"
    ))


def fence_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per year and duration bucket: log-IQR fences, mean fares and share outside."""
    return rounded(_cleaning_outputs(spark, tables_dir, out_dir).fence_report)


def drop_all_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows that occur exactly once."""
    return cleaning.drop_all_duplicates(Tables(spark, tables_dir).trip_log.select(*TRIP_COLUMNS))


def drop_at_threshold(
    spark: SparkSession, tables_dir: str, column: str = "trip_miles", threshold: float = 1000.0, larger: bool = True
) -> DataFrame:
    """Trips without a value at or beyond the threshold (null values stay)."""
    return cleaning.drop_at_threshold(Tables(spark, tables_dir).trip_log, column, threshold, larger)


def drop_zero_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose total is present and not zero."""
    return cleaning.drop_zero_or_null(Tables(spark, tables_dir).trip_log, "trip_total")


def fare_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the tariff model fare, its differences and the rule flag."""
    t = Tables(spark, tables_dir)
    return rounded(cleaning.fare_rule_flags(t.trip_log, t.rules()))


def fare_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit count and rate of each fare rule over the stored trips."""
    t = Tables(spark, tables_dir)
    return rounded(cleaning.fare_rule_report(t.trip_log, t.rules()))


def haversine_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the straight-line distance between its centroids."""
    return rounded(Tables(spark, tables_dir).trip_log.withColumn("model_miles", trip_distance_miles()))


def duration_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip counts per duration bucket."""
    return cleaning.duration_bucket_counts(Tables(spark, tables_dir).trip_log)


def log_iqr_flags(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Every trip flagged against log-IQR fences of its year and duration bucket."""
    trips = cleaning.with_duration_bucket(cleaning.with_year(Tables(spark, tables_dir).trip_log))
    # Saved, the few fences have a known size: Spark broadcasts them, and the trips stay where they are.
    fences = storage.save_and_read(cleaning.fit_log_iqr_fences(trips, by=["year"], k=k), storage.scratch_dir(spark, "fences"), "fences")
    return cleaning.flag_log_iqr(trips, fences, by=["year"]).select(*TRIP_COLUMNS, "bucket_start_s", "IQR_outlier")


def federal_holidays(
    spark: SparkSession, tables_dir: str, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Observed federal holidays from 1 January of the first year to 31 December of the last.

    The years default to the range of trip start years; the calendar is a
    few hundred days per year, generated from one aggregate row.
    """
    bounds = Tables(spark, tables_dir).trip_log.agg(
        F.min(F.year(START)).alias("y0"), F.max(F.year(START)).alias("y1")
    )
    y0 = F.lit(first_year) if first_year is not None else F.col("y0")
    y1 = F.lit(last_year) if last_year is not None else F.col("y1")
    days = bounds.where(y0.isNotNull() & y1.isNotNull()).select(
        F.explode(F.sequence(F.make_date(y0, F.lit(1), F.lit(1)), F.make_date(y1, F.lit(12), F.lit(31)))).alias(
            "holiday_date"
        )
    )
    return days.where(is_federal_holiday(F.col("holiday_date")))


def workday_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with ``workday``: Monday to Friday and not a federal holiday."""
    return Tables(spark, tables_dir).trip_log.withColumn("workday", workday_expr(START))


def daytime_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with ``daytime``: start strictly between 06:00 and 19:00."""
    return Tables(spark, tables_dir).trip_log.withColumn("daytime", daytime_expr(START))


def load_trip_range(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = 2015,
    start: str | None = None,
    end: str | None = None,
    end_of_day: bool = True,
) -> DataFrame:
    """Stored trips by start time, from a year or from two ``YYYYMMDD`` day bounds."""
    return load_range(Tables(spark, tables_dir).trip_log, year, start, end, end_of_day)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and null share of every stored trip column."""
    return rounded(profiles.null_profile(Tables(spark, tables_dir).trip_log.select(*TRIP_COLUMNS)))


def histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of trip totals over their whole range."""
    return rounded(profiles.histogram(Tables(spark, tables_dir).trip_log, "trip_total", bins))
