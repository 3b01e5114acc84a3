"""Jobs over cleaned trips: the monthly panel, feature matrix, labels and trend line.

Each function takes a Spark session and the folder of input tables.  A
year's features come from that year's cleaned trips only, so each job reads
just the years it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.operators import approx, areas, cleaning, features, profiles, trend
from fleetcast.plans.common import Tables, rounded

FEATURE_YEAR = 2015
LABEL_YEAR = 2016


def taxi_month_panel(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Dense (taxi, month 1-12) panel of the fourteen measures for ``year``."""
    return rounded(features.panel_from_matrix(Tables(spark, tables_dir).matrix(year)))


def break_hours(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Longest and average gap between active hours per taxi and month of ``year``."""
    return features.break_hours(features.panel_from_matrix(Tables(spark, tables_dir).matrix(year)))


def working_areas(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Main pickup area of each taxi in each month of ``year``, and how much of its work starts there."""
    return rounded(areas.working_areas(Tables(spark, tables_dir).clean_year(year)))


def build_feature_matrix(
    spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Per-taxi matrix of fourteen 12-month arrays, written as the named table ``features_<year>``."""
    out_dir = out_dir or storage.scratch_dir(spark, "features")
    matrix = rounded(Tables(spark, tables_dir).matrix(year))
    return storage.save_and_read(matrix, out_dir, f"features_{year}")


def build_revenue_labels(
    spark: SparkSession, tables_dir: str, year: int = LABEL_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Yearly and monthly revenue labels per taxi, written as the named table ``labels_<year>``."""
    out_dir = out_dir or storage.scratch_dir(spark, "labels")
    labels = rounded(Tables(spark, tables_dir).labels(year))
    return storage.save_and_read(labels, out_dir, f"labels_{year}")


def dataset_roundtrip(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR, out_dir: str | None = None) -> DataFrame:
    """Save the feature matrix under a name and read it back by that name."""
    out_dir = out_dir or storage.scratch_dir(spark, "datasets")
    matrix = rounded(Tables(spark, tables_dir).matrix(year))
    storage.save_table(matrix, out_dir, f"features_{year}")
    return storage.read_table(spark, out_dir, f"features_{year}")


def fleet_trend(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Fleet mean of monthly trips and revenue, idle months counted as zero."""
    return rounded(profiles.fleet_trend(Tables(spark, tables_dir).matrix(year)))


def entity_profile(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Per taxi: mean monthly trips and revenue and number of active months."""
    return rounded(profiles.entity_profile(Tables(spark, tables_dir).matrix(year)))


def measure_trends(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Fleet mean of all fourteen monthly measures."""
    return rounded(profiles.measure_trends(Tables(spark, tables_dir).matrix(year)))


def measure_profiles(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Each taxi's mean month in all fourteen measures."""
    return rounded(profiles.measure_profiles(Tables(spark, tables_dir).matrix(year)))


def feature_matrix_wide(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR, out_dir: str | None = None) -> DataFrame:
    """The feature matrix with 168 named columns, written as the named table ``features_wide_<year>``."""
    out_dir = out_dir or storage.scratch_dir(spark, "features")
    return storage.save_and_read(features.wide_matrix(rounded(Tables(spark, tables_dir).matrix(year))), out_dir, f"features_wide_{year}")


def period_revenue_labels(
    spark: SparkSession, tables_dir: str, year: int = LABEL_YEAR, freq: str = "week", out_dir: str | None = None
) -> DataFrame:
    """Revenue labels per taxi and calendar period, written as the named table ``labels_<year>_<freq>``."""
    out_dir = out_dir or storage.scratch_dir(spark, "labels")
    labels = features.period_labels(Tables(spark, tables_dir).clean_year(year), year, freq)
    return storage.save_and_read(rounded(labels), out_dir, f"labels_{year}_{freq}")


def share_box_stats(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Box-plot statistics of taxis' mean workday and daytime revenue shares."""
    return rounded(profiles.share_box_stats(Tables(spark, tables_dir).matrix(year)))


def label_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many taxis with features have no next-year label."""
    t = Tables(spark, tables_dir)
    m = t.matrix(FEATURE_YEAR).select("taxi_id")
    lab = t.labels(LABEL_YEAR).select("taxi_id", F.lit(1).alias("__has"))
    out = m.join(lab, "taxi_id", "left").agg(
        F.count(F.lit(1)).alias("taxis"), F.count_if(F.col("__has").isNull()).alias("unlabelled")
    )
    return rounded(out.select(
        F.col("taxis").cast("bigint"),
        F.col("unlabelled").cast("bigint"),
        F.coalesce(F.try_divide(F.col("unlabelled").cast("double"), F.col("taxis").cast("double")), F.lit(0.0)).alias(
            "unlabelled_share"
        ),
    ))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trend.revenue_pairs(t.matrix(FEATURE_YEAR), t.labels(LABEL_YEAR))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of next-year revenue on this year's revenue across taxis."""
    return rounded(trend.trend_line(_pairs(spark, tables_dir)))


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _pairs(spark, tables_dir).cache()
    return trend.predict(pairs, trend.trend_line(pairs))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared and absolute error and two ratios of the trend line."""
    m = trend.error_metrics(_predictions(spark, tables_dir))
    return rounded(m.select("taxis", "mse", "mae", "ratio", "ratio2", "zero_labels"))


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-taxi actual, predicted and residual revenue of the trend line."""
    return rounded(_predictions(spark, tables_dir))


def ranked_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis numbered by actual next-year revenue, beside the trend-line prediction."""
    return rounded(trend.ranked(_predictions(spark, tables_dir)))


def two_year_panel(t: Tables) -> DataFrame:
    return features.multi_year_panel(t.labels(FEATURE_YEAR), t.labels(LABEL_YEAR))


def multi_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue over two years, periods 1-24, for taxis labelled in both."""
    return rounded(two_year_panel(Tables(spark, tables_dir)))


def cohort_filter(spark: SparkSession, tables_dir: str, cohort: str = "test") -> DataFrame:
    """The two-year panel restricted to a saved cohort, without excluded taxis."""
    t = Tables(spark, tables_dir)
    return rounded(features.cohort_filter(two_year_panel(t), t.read("taxi_cohorts"), cohort))


def approx_total_quantiles(spark: SparkSession, tables_dir: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Sketch quartiles of trip totals per taxi and month of cleaned trips."""
    return approx.approx_quantiles(Tables(spark, tables_dir).clean_year(year))


def approx_distinct_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and approximate distinct taxis per month of the trip store."""
    return approx.approx_distinct_per_month(Tables(spark, tables_dir).trip_log)


def approx_fence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fence report from sketch quartiles of log totals."""
    t = Tables(spark, tables_dir)
    staged = cleaning.stage_trips(t.trip_log, t.rules())
    return rounded(approx.approx_fence_report(staged.where(F.col("drop_step").isNull())))
