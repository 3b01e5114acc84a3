"""Trip jobs agree with their reference SQL on the sf0.01 tables."""

import pytest

from fleetcast.plans import trip_reports
from fleetcast.plans import trip_reports_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("monthly_clean_revenue", sql.MONTHLY_CLEAN_REVENUE_SQL),
    ("clean_trips", sql.CLEAN_TRIPS_SQL),
    ("cleaning_audit", sql.CLEANING_AUDIT_SQL),
    ("fence_report", sql.FENCE_REPORT_SQL),
    ("drop_all_duplicates", sql.DROP_ALL_DUPLICATES_SQL),
    ("drop_at_threshold", sql.DROP_AT_THRESHOLD_SQL),
    ("drop_zero_or_null", sql.DROP_ZERO_OR_NULL_SQL),
    ("fare_rule_flags", sql.FARE_RULE_FLAGS_SQL),
    ("fare_rule_report", sql.FARE_RULE_REPORT_SQL),
    ("haversine_miles", sql.HAVERSINE_MILES_SQL),
    ("duration_buckets", sql.DURATION_BUCKETS_SQL),
    ("log_iqr_flags", sql.LOG_IQR_FLAGS_SQL),
    ("federal_holidays", sql.FEDERAL_HOLIDAYS_SQL),
    ("workday_flag", sql.WORKDAY_FLAG_SQL),
    ("daytime_flag", sql.DAYTIME_FLAG_SQL),
    ("load_trip_range", sql.LOAD_TRIP_RANGE_SQL),
    ("null_profile", sql.NULL_PROFILE_SQL),
    ("histogram", sql.HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, query, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(trip_reports, name)(spark, tables_dir), tables_dir, query)
