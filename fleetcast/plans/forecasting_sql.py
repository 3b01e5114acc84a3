"""Reference SQL (DuckDB dialect) for the deterministic rolling-window jobs."""

from fleetcast.plans.feature_reports_sql import _TWO_YEARS
from fleetcast.plans.trip_reports_sql import CLEANING_CTE

_WINDOWS = f"""{_TWO_YEARS}
, s AS (SELECT taxi_id, list(r1 ORDER BY period) AS series FROM series GROUP BY taxi_id)
, w AS (
  SELECT taxi_id, o.range::INTEGER AS origin, series[o.range:o.range + 11] AS history,
    (o.range + 12)::INTEGER AS target_period, series[o.range + 12] AS target
  FROM s, range(1, 13) o
)"""

SERIES_WINDOWS_SQL = f"""{_WINDOWS}
SELECT taxi_id, origin, list_transform(history, lambda v: round(v, 6)) AS history, target_period,
  round(target, 6) AS target
FROM w"""

_AR1 = f"""{_WINDOWS}
, test AS (SELECT DISTINCT taxi_id FROM taxi_cohorts WHERE cohort = 'test')
, pairs AS (
  SELECT w.taxi_id, origin, target_period, target, history[12] AS last, unnest(history[1:11]) AS x,
    unnest(history[2:12]) AS y
  FROM w JOIN test USING (taxi_id)
), fit AS (
  SELECT taxi_id, origin, target_period, any_value(target) AS actual, any_value(last) AS last,
    avg(x) AS mx, avg(y) AS my, sum((x - mx_) * (y - my_)) AS sxy, sum((x - mx_) * (x - mx_)) AS sxx
  FROM (SELECT *, avg(x) OVER (PARTITION BY taxi_id, origin) AS mx_,
               avg(y) OVER (PARTITION BY taxi_id, origin) AS my_ FROM pairs)
  GROUP BY taxi_id, origin, target_period
), ar1 AS (
  SELECT taxi_id, origin, target_period, actual,
    greatest(CASE WHEN sxx > 0 THEN my - (sxy / sxx) * mx + (sxy / sxx) * last ELSE my END, 0.0) AS forecast
  FROM fit
)"""

ROLLING_AR1_FORECAST_SQL = f"""{_AR1}
SELECT taxi_id, origin, target_period, round(actual, 6) AS actual, round(forecast, 6) AS forecast,
  round(abs(forecast - actual), 6) AS abs_error
FROM ar1"""

FORECAST_ERROR_SQL = f"""{_AR1}
, scoped AS (
  SELECT *, 'all' AS scope FROM ar1
  UNION ALL
  SELECT *, 'without_excluded' FROM ar1
  WHERE taxi_id NOT IN (SELECT taxi_id FROM taxi_cohorts WHERE cohort = 'excluded')
)
SELECT target_period, scope, count(*)::BIGINT AS taxis, round(avg(abs(forecast - actual)), 6) AS mae,
  round(avg(actual), 6) AS mean_actual,
  round(CASE WHEN avg(actual) <> 0 THEN avg(abs(forecast - actual)) / avg(actual) END, 6) AS ratio2
FROM scoped GROUP BY target_period, scope"""

_MEASURES = [
    "count", "total_daytime0", "total_daytime1", "max_break_hrs", "avg_break_hrs", "miles_mean", "total_25p",
    "total_50p", "total_75p", "total_mean", "seconds_mean", "total_sum", "total_workday0", "total_workday1",
]
_INTEGER = ("count", "max_break_hrs", "avg_break_hrs")


def _year_panel(year: int, tag: str) -> str:
    """The dense panel CTE of one year with its relations renamed ``<name>_<tag>``."""
    import re

    from fleetcast.plans.feature_reports_sql import _panel_cte

    cte = _panel_cte(year)
    for name in ("ctw", "ct", "tm", "hrs", "gaps", "br", "grid", "panel"):
        cte = re.sub(rf"\b{name}\b(?= AS \()", f"{name}_{tag}", cte)
        cte = re.sub(rf"(FROM|JOIN) {name}\b", rf"\1 {name}_{tag}", cte)
        cte = re.sub(rf"\b{name}\.", f"{name}_{tag}.", cte)
    return cte


def _window_list(m: str) -> str:
    value = f"{m}" if m in _INTEGER else f"round({m}, 6)"
    return f"list({value} ORDER BY period)[o.range:o.range + 11] AS {m}"


FEATURE_WINDOWS_SQL = f"""{CLEANING_CTE}{_year_panel(2015, "a")}{_year_panel(2016, "b")}
, both_years AS (SELECT DISTINCT taxi_id FROM panel_a JOIN panel_b USING (taxi_id))
, periods AS (
  SELECT taxi_id, month AS period, * EXCLUDE (taxi_id, month) FROM panel_a WHERE taxi_id IN (SELECT taxi_id FROM both_years)
  UNION ALL
  SELECT taxi_id, month + 12, * EXCLUDE (taxi_id, month) FROM panel_b WHERE taxi_id IN (SELECT taxi_id FROM both_years)
)
SELECT taxi_id, o.range::INTEGER AS origin, {", ".join(_window_list(m) for m in _MEASURES)},
  round(list(total_sum ORDER BY period)[o.range + 12], 6) AS label
FROM periods, range(1, 13) o
GROUP BY taxi_id, o.range"""
