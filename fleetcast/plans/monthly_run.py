"""The monthly production run: newly arrived exports in, next month's revenue forecasts out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.operators.features import feature_matrix, monthly_measures
from fleetcast.plans import ingest_jobs
from fleetcast.plans.ar_search import ar_aic_fits
from fleetcast.plans.common import StoreTables, Tables, rounded
from fleetcast.plans.forecasting import window_features, window_forest
from fleetcast.schema import START

HISTORY = 12
SCHEMA = "taxi_id bigint, target_month date, revenue_12m double, ar_forecast double, forest_forecast double"


def last_month(t: Tables) -> dt.date | None:
    """The first day of the latest month in which a clean trip starts; later years are cleaned first."""
    years = sorted((r.y for r in t.trip_log.select(F.year(START).alias("y")).distinct().collect() if r.y is not None), reverse=True)
    for year in years:
        latest = t.clean_year(year).agg(F.max(START)).first()[0]
        if latest is not None:
            return latest.date().replace(day=1)
    return None


def _period(last: dt.date) -> Column:
    """Months numbered so that `last` is HISTORY + 1; they run on across the year's end."""
    return (F.year(START) - last.year) * 12 + F.month(START) - last.month + HISTORY + 1


def forecast_next_month(t: Tables, out_dir: str) -> DataFrame:
    """Forecasts of the month after the data, one row per taxi with a clean trip in the last twelve months.

    The autoregression continues each taxi's own twelve monthly revenues, 0 when
    idle.  The forest learns the last month's revenue from the measures of the
    twelve months before it, and is then given the measures of the last twelve.
    Without clean trips, there are no rows.
    """
    spark, last = t.spark, last_month(t)
    if last is None:
        return spark.createDataFrame([], SCHEMA)
    trips = t.clean_year(last.year - 1).unionByName(t.clean_year(last.year))
    measures = monthly_measures(trips.where(_period(last) >= 1), period=_period(last))
    measures = storage.save_and_read(measures, out_dir, "measures")
    latest = feature_matrix(measures.where("month >= 2"), HISTORY, first=2)
    latest = storage.save_and_read(window_features(latest), out_dir, "latest_features")

    revenue = F.col("total_sum").cast("array<double>")
    windows = latest.select("taxi_id", F.lit(1).alias("origin"), F.lit(HISTORY + 1).alias("target_period"), revenue.alias("history"), F.lit(None).cast("double").alias("target"))
    ar = ar_aic_fits(windows).select("taxi_id", F.greatest("raw_forecast", F.lit(0.0)).alias("ar_forecast"))

    earned = measures.where(F.col("month") == HISTORY + 1).select("taxi_id", F.col("total_sum").cast("double").alias("label"))
    before = feature_matrix(measures.where(F.col("month") <= HISTORY), HISTORY).join(earned, "taxi_id", "left").na.fill(0.0, ["label"])
    before = storage.save_and_read(window_features(before).select("taxi_id", "features", "label"), out_dir, "training")
    # Taxis that are all new this month leave nothing to learn from; the forest then says what they earned.
    scored = latest.withColumn("prediction", F.element_at(revenue, -1)) if before.isEmpty() else window_forest().fit(before).transform(latest)

    next_month = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    total = F.aggregate(revenue, F.lit(0.0), lambda a, x: a + x)
    forest = scored.select("taxi_id", F.lit(next_month).alias("target_month"), total.alias("revenue_12m"), F.greatest("prediction", F.lit(0.0)).alias("forest_forecast"))
    return forest.join(ar, "taxi_id").select("taxi_id", "target_month", "revenue_12m", "ar_forecast", "forest_forecast")


def next_month_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the exports into the trip store, clean it, and write the table ``next_month_forecast``.

    Running again with the same exports inserts no trips and gives the same forecasts.
    """
    out_dir = out_dir or storage.scratch_dir(spark, "monthly-run")
    ingest_jobs.merge_new_trips(spark, tables_dir, out_dir)
    forecasts = forecast_next_month(StoreTables(spark, tables_dir, f"{out_dir}/trip_store"), out_dir)
    return storage.save_and_read(rounded(forecasts), out_dir, "next_month_forecast")
