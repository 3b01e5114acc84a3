"""Approximate statistics for very large groups: sketches instead of exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.schema import ENTITY, METRIC, START

# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and sketch quartiles of trip totals per taxi and month."""
    q = F.percentile_approx(F.col(METRIC), [0.25, 0.5, 0.75], accuracy)
    agg = clean.groupBy(F.col(ENTITY).alias("taxi_id"), F.month(START).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("__q")
    )
    return agg.select(
        "taxi_id",
        "month",
        F.col("trips").cast("bigint"),
        F.col("__q")[0].cast("double").alias("total_25p"),
        F.col("__q")[1].cast("double").alias("total_50p"),
        F.col("__q")[2].cast("double").alias("total_75p"),
    )


def approx_distinct_per_month(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct taxis per year and month of the start."""
    agg = trips.groupBy(F.year(START).cast("int").alias("year"), F.month(START).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(ENTITY, rsd).alias("__taxis")
    )
    return agg.select(
        "year",
        "month",
        F.col("trips").cast("bigint"),
        F.when(F.col("trips") > 0, F.greatest(F.col("__taxis"), F.lit(1))).otherwise(F.lit(0)).cast("bigint").alias("taxis"),
    )


def approx_fence_report(passing: DataFrame, k: float = 1.5, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Fence report whose quartiles come from a quantile sketch of log totals, in one aggregate."""
    total = F.col(METRIC)
    stats = (
        passing.where(F.col("bucket_start_s").isNotNull())
        .groupBy("year", "bucket_start_s", "bucket_end_s")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare").alias("avg_fare"),
            F.avg("model_fare").alias("avg_model_fare"),
            F.percentile_approx(F.when(total > 0, F.ln(total)), [0.25, 0.75], accuracy).alias("__q"),
        )
    )
    q1, q3 = F.col("__q")[0], F.col("__q")[1]
    return stats.select(
        "year",
        "bucket_start_s",
        "bucket_end_s",
        F.col("trips").cast("bigint"),
        F.exp(q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        F.exp(q3 + F.lit(k) * (q3 - q1)).alias("upper"),
        "avg_fare",
        "avg_model_fare",
    )
