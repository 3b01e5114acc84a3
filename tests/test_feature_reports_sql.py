"""Panel, label and trend jobs agree with their reference SQL."""

import pytest

from fleetcast.plans import feature_reports
from fleetcast.plans import feature_reports_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("taxi_month_panel", sql.TAXI_MONTH_PANEL_SQL),
    ("break_hours", sql.BREAK_HOURS_SQL),
    ("build_revenue_labels", sql.BUILD_REVENUE_LABELS_SQL),
    ("fleet_trend", sql.FLEET_TREND_SQL),
    ("entity_profile", sql.ENTITY_PROFILE_SQL),
    ("share_box_stats", sql.SHARE_BOX_STATS_SQL),
    ("working_areas", sql.WORKING_AREAS_SQL),
    ("label_attrition", sql.LABEL_ATTRITION_SQL),
    ("year_over_year", sql.YEAR_OVER_YEAR_SQL),
    ("regression_metrics", sql.REGRESSION_METRICS_SQL),
    ("residuals", sql.RESIDUALS_SQL),
    ("ranked_predictions", sql.RANKED_PREDICTIONS_SQL),
    ("multi_year_panel", sql.MULTI_YEAR_PANEL_SQL),
    ("cohort_filter", sql.COHORT_FILTER_SQL),
    ("build_feature_matrix", sql.BUILD_FEATURE_MATRIX_SQL),
    ("dataset_roundtrip", sql.DATASET_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, query, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(feature_reports, name)(spark, tables_dir), tables_dir, query)
