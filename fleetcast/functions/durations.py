"""Trip duration buckets: ten-minute buckets below an hour, hourly above."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(seconds="trip_seconds") -> Column:
    """Lower bound in seconds of the half-open bucket; null for null or negative durations."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    s = F.when(~F.isnan(s), s)
    return (
        F.when(s >= 3600, F.floor(s / 3600) * 3600)
        .when(s >= 0, F.floor(s / 600) * 600)
        .cast("bigint")
    )


def bucket_end(start: Column) -> Column:
    """Upper bound (exclusive) of the bucket that starts at ``start``."""
    return (start + F.when(start >= 3600, F.lit(3600)).otherwise(F.lit(600))).cast("bigint")
