"""Column names and types of the typed trip table."""

from pyspark.sql import types as T

ENTITY = "taxi_id"
START = "trip_start_timestamp"
END = "trip_end_timestamp"
METRIC = "trip_total"

# The sixteen typed trip columns, in stored order.
TRIP_COLUMNS = [
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
]

MONEY_COLUMNS = ["fare", "tips", "tolls", "extras", "trip_total"]
COORDINATE_COLUMNS = [
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
]
TIMESTAMP_COLUMNS = ["trip_start_timestamp", "trip_end_timestamp"]
DECIMAL_COLUMNS = ["trip_seconds", "trip_miles"]
TEXT_COLUMNS = ["payment_type", "company"]

TRIP_SCHEMA = T.StructType(
    [T.StructField("taxi_id", T.LongType())]
    + [T.StructField(c, T.TimestampNTZType()) for c in TIMESTAMP_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in DECIMAL_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in COORDINATE_COLUMNS]
)

# Columns added by the fare model and the two outlier detectors.
FARE_COLUMNS = ["model_miles", "model_fare", "abs_fare_diff", "abs_pct_diff"]
CLEAN_COLUMNS = TRIP_COLUMNS + FARE_COLUMNS + ["Model_outliers", "IQR_outlier"]

# The fourteen monthly measures of the taxi-month panel, in feature order.
MEASURES = [
    "count",
    "total_daytime0",
    "total_daytime1",
    "max_break_hrs",
    "avg_break_hrs",
    "miles_mean",
    "total_25p",
    "total_50p",
    "total_75p",
    "total_mean",
    "seconds_mean",
    "total_sum",
    "total_workday0",
    "total_workday1",
]
INTEGER_MEASURES = {"count", "max_break_hrs", "avg_break_hrs"}

# Title-case CSV header of each typed column in the raw exports.
CSV_HEADERS = {
    "taxi_id": "Taxi ID",
    "trip_start_timestamp": "Trip Start Timestamp",
    "trip_end_timestamp": "Trip End Timestamp",
    "trip_seconds": "Trip Seconds",
    "trip_miles": "Trip Miles",
    "fare": "Fare",
    "tips": "Tips",
    "tolls": "Tolls",
    "extras": "Extras",
    "trip_total": "Trip Total",
    "payment_type": "Payment Type",
    "company": "Company",
    "pickup_centroid_latitude": "Pickup Centroid Latitude",
    "pickup_centroid_longitude": "Pickup Centroid Longitude",
    "dropoff_centroid_latitude": "Dropoff Centroid Latitude",
    "dropoff_centroid_longitude": "Dropoff Centroid Longitude",
}


def feature_names(months: int = 12) -> list[str]:
    """Flat feature names ``<measure>_<n>`` in matrix order."""
    return [f"{m}_{n}" for m in MEASURES for n in range(1, months + 1)]
