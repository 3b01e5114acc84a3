"""Sketch-based queries against brute-force exact answers."""

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import feature_reports, trip_reports
from fleetcast.plans.common import Tables


def _rank_ok(values, q, p):
    """q is present and some rank it holds lies within 0.01 * n + 1 of p * n."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == q]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    approx = feature_reports.approx_total_quantiles(spark, sf001).collect()
    clean = Tables(spark, sf001).clean_year(2015)
    groups = clean.groupBy("taxi_id", F.month("trip_start_timestamp").alias("month")).agg(F.collect_list("trip_total").alias("v"))
    exact = {(r.taxi_id, r.month): r.v for r in groups.collect()}
    assert len(approx) == len(exact)
    for r in approx:
        values = exact[(r.taxi_id, r.month)]
        assert r.trips == len(values)
        for q, p in ((r.total_25p, 0.25), (r.total_50p, 0.5), (r.total_75p, 0.75)):
            assert _rank_ok(values, q, p), (r, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    approx = {(r.year, r.month): r for r in feature_reports.approx_distinct_taxis(spark, sf001).collect()}
    trips = spark.read.parquet(f"{sf001}/trip_log.parquet")
    exact = trips.groupBy(F.year("trip_start_timestamp").alias("y"), F.month("trip_start_timestamp").alias("m")).agg(
        F.count("*").alias("n"), F.countDistinct("taxi_id").alias("d")
    )
    for r in exact.collect():
        a = approx[(r.y, r.m)]
        assert a.trips == r.n and abs(a.taxis - r.d) <= 0.05 * r.d and a.taxis >= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fence_report_matches_exact_groups(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    approx = {(r.year, r.bucket_start_s): r for r in feature_reports.approx_fence_report(spark, sf001).collect()}
    exact = {(r.year, r.bucket_start_s): r for r in trip_reports.fence_report(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert a.trips == e.trips and abs(a.avg_fare - e.avg_fare) < 1e-6 and a.lower <= a.upper
