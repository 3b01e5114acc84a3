"""Physical plans: pruning, pushdown, broadcast and no Python in the JVM-side jobs."""

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from fleetcast.functions.fares import load_rules
from fleetcast.operators import cleaning, features
from fleetcast.plans import trip_reports
from fleetcast.schema import TRIP_COLUMNS
from fleetcast.sources.trip_store import load_range, with_partition_columns

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_year_load_prunes_partitions(spark, sf001):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    trips = spark.read.parquet(f"{sf001}/trip_log.parquet")
    with_partition_columns(trips.select(*TRIP_COLUMNS)).write.partitionBy("year", "month").parquet(path)
    text = plan_text(load_range(spark.read.parquet(path), year=2015))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    assert "PushedFilters: [IsNotNull(trip_start_timestamp), GreaterThanOrEqual(trip_start_timestamp" in text


def test_cleaning_and_panel_stay_in_the_jvm(spark, sf001):
    trips = load_range(spark.read.parquet(f"{sf001}/trip_log.parquet"), year=2015)
    rules = load_rules(spark.read.parquet(f"{sf001}/fare_rules.parquet"))
    clean = cleaning.clean_trips(trips, rules).clean
    panel = features.panel_from_matrix(features.feature_matrix(features.monthly_measures(clean)))
    text = plan_text(panel)
    assert not any(node in text for node in PYTHON_NODES)


def test_fence_join_is_broadcast_at_runtime(spark, sf001):
    trips = cleaning.with_duration_bucket(cleaning.with_year(spark.read.parquet(f"{sf001}/trip_log.parquet")))
    fences = cleaning.fit_log_iqr_fences(trips, by=["year"])
    flagged = cleaning.flag_log_iqr(trips, fences, by=["year"])
    flagged.agg(F.sum("IQR_outlier")).collect()
    out = flagged.agg(F.sum("IQR_outlier"))
    out.collect()
    text = plan_text(out)
    assert "BroadcastHashJoin" in text


def test_trips_are_not_shuffled_to_meet_their_fences(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Below the size of the trips, as a year of a real fleet is.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 100_000)
    try:
        text = plan_text(trip_reports.log_iqr_flags(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text and "hashpartitioning" not in text
