"""Reference SQL (DuckDB dialect) for the panel, label and trend jobs."""

from fleetcast.plans.trip_reports_sql import CLEANING_CTE, HOLIDAY_PREDICATE

# Dense taxi x month panel of one year's clean trips; expects a relation
# clean(yr, ...) from the cleaning chain and produces relation panel.
def _panel_cte(year: int) -> str:
    return f"""
, ct AS (
  SELECT *, month(trip_start_timestamp)::INTEGER AS m, CAST(trip_start_timestamp AS DATE) AS d,
    CASE WHEN CAST(trip_start_timestamp AS TIME) > TIME '06:00:00'
      AND CAST(trip_start_timestamp AS TIME) < TIME '19:00:00' THEN 1 ELSE 0 END AS daytime
  FROM clean WHERE yr = {year}
), ctw AS (
  SELECT *, CASE WHEN dayofweek(d) BETWEEN 1 AND 5 AND NOT {HOLIDAY_PREDICATE} THEN 1 ELSE 0 END AS workday
  FROM ct
), tm AS (
  SELECT taxi_id, m, count(trip_total) AS cnt, sum(trip_total) AS s, avg(trip_total) AS mean,
    quantile_cont(trip_total, 0.25) AS q25, quantile_cont(trip_total, 0.5) AS q50,
    quantile_cont(trip_total, 0.75) AS q75, avg(trip_miles) AS miles, avg(trip_seconds) AS secs,
    sum(CASE WHEN daytime = 1 THEN trip_total END) AS d1, sum(CASE WHEN daytime = 0 THEN trip_total END) AS d0,
    sum(CASE WHEN workday = 1 THEN trip_total END) AS w1, sum(CASE WHEN workday = 0 THEN trip_total END) AS w0
  FROM ctw GROUP BY ALL
), hrs AS (
  SELECT DISTINCT taxi_id, m, (epoch(date_trunc('hour', trip_start_timestamp)) // 3600)::BIGINT AS h FROM ct
), gaps AS (
  SELECT taxi_id, m, h - lag(h) OVER (PARTITION BY taxi_id, m ORDER BY h) AS g FROM hrs
), br AS (
  SELECT taxi_id, m, count(g) AS ng, max(g) AS mx, floor(avg(g)) AS av FROM gaps GROUP BY ALL
), grid AS (
  SELECT taxi_id, r.range::INTEGER AS m FROM (SELECT DISTINCT taxi_id FROM ct), range(1, 13) r
), panel AS (
  SELECT g.taxi_id, g.m AS month,
    coalesce(cnt, 0)::BIGINT AS count,
    coalesce(CASE WHEN s <> 0 THEN d0 / s END, 0.0) AS total_daytime0,
    coalesce(CASE WHEN s <> 0 THEN d1 / s END, 0.0) AS total_daytime1,
    (CASE WHEN tm.taxi_id IS NULL THEN 720 WHEN ng = 0 THEN 360 ELSE mx END)::BIGINT AS max_break_hrs,
    (CASE WHEN tm.taxi_id IS NULL THEN 720 WHEN ng = 0 THEN 360 ELSE av END)::BIGINT AS avg_break_hrs,
    coalesce(miles, 0.0) AS miles_mean, coalesce(q25, 0.0) AS total_25p, coalesce(q50, 0.0) AS total_50p,
    coalesce(q75, 0.0) AS total_75p, coalesce(mean, 0.0) AS total_mean, coalesce(secs, 0.0) AS seconds_mean,
    coalesce(s, 0.0) AS total_sum,
    coalesce(CASE WHEN s <> 0 THEN w0 / s END, 0.0) AS total_workday0,
    coalesce(CASE WHEN s <> 0 THEN w1 / s END, 0.0) AS total_workday1
  FROM grid g LEFT JOIN tm USING (taxi_id, m) LEFT JOIN br USING (taxi_id, m)
)"""


def _labels_cte(year: int, name: str) -> str:
    months = ",\n    ".join(
        f"coalesce(sum(CASE WHEN month(trip_start_timestamp) = {i} THEN trip_total END), 0.0) AS Y_{i}"
        for i in range(1, 13)
    )
    return f"""
, {name} AS (
  SELECT taxi_id, coalesce(sum(trip_total), 0.0) AS Y_total,
    {months}
  FROM clean WHERE yr = {year} GROUP BY taxi_id
)"""


PANEL_COLUMNS = """taxi_id, month, count, round(total_daytime0, 6) AS total_daytime0,
  round(total_daytime1, 6) AS total_daytime1, max_break_hrs, avg_break_hrs, round(miles_mean, 6) AS miles_mean,
  round(total_25p, 6) AS total_25p, round(total_50p, 6) AS total_50p, round(total_75p, 6) AS total_75p,
  round(total_mean, 6) AS total_mean, round(seconds_mean, 6) AS seconds_mean, round(total_sum, 6) AS total_sum,
  round(total_workday0, 6) AS total_workday0, round(total_workday1, 6) AS total_workday1"""

TAXI_MONTH_PANEL_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}
SELECT {PANEL_COLUMNS} FROM panel"""

BREAK_HOURS_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}
SELECT taxi_id, month, max_break_hrs, avg_break_hrs FROM panel"""

BUILD_REVENUE_LABELS_SQL = f"""{CLEANING_CTE}{_labels_cte(2016, "labels")}
SELECT taxi_id, round(Y_total, 6) AS Y_total, {", ".join(f"round(Y_{i}, 6) AS Y_{i}" for i in range(1, 13))}
FROM labels"""

FLEET_TREND_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}
SELECT month, count(*)::BIGINT AS taxis, round(avg(count), 6) AS avg_count,
  round(avg(total_sum), 6) AS avg_total_sum
FROM panel GROUP BY month"""

ENTITY_PROFILE_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}
SELECT taxi_id, round(avg(count), 6) AS avg_count, round(avg(total_sum), 6) AS avg_total_sum,
  count(*) FILTER (WHERE count > 0)::INTEGER AS active_months
FROM panel GROUP BY taxi_id"""

WORKING_AREAS_SQL = f"""{CLEANING_CTE}
, t AS (
  SELECT taxi_id, month(trip_start_timestamp)::INTEGER AS month, pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon
  FROM clean WHERE yr = 2015
), a AS (
  SELECT taxi_id, month, lat, lon, count(*) AS n FROM t WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), b AS (
  SELECT *, sum(n) OVER w AS located, count(*) OVER w AS areas, row_number() OVER (w ORDER BY n DESC, lat, lon) AS place
  FROM a WINDOW w AS (PARTITION BY taxi_id, month)
), grid AS (
  SELECT taxi_id, m::INTEGER AS month FROM (SELECT DISTINCT taxi_id FROM t), range(1, 13) g(m)
)
SELECT taxi_id, month, coalesce(located, 0)::BIGINT AS located_trips, coalesce(areas, 0)::BIGINT AS areas,
  round(lat, 6) AS main_latitude, round(lon, 6) AS main_longitude, round(coalesce(n / located, 0), 6)::DOUBLE AS main_share
FROM grid LEFT JOIN (SELECT * FROM b WHERE place = 1) USING (taxi_id, month)"""

SHARE_BOX_STATS_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}
, x AS (
  SELECT taxi_id, 'workday1' AS measure, avg(total_workday1) AS x FROM panel GROUP BY taxi_id
  UNION ALL
  SELECT taxi_id, 'daytime1', avg(total_daytime1) FROM panel GROUP BY taxi_id
), q AS (
  SELECT measure, count(*) AS taxis, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3
  FROM x GROUP BY measure
)
SELECT q.measure, q.taxis::BIGINT AS taxis, round(q1, 6) AS q1, round(median, 6) AS median, round(q3, 6) AS q3,
  round(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), 6) AS whisker_low,
  round(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), 6) AS whisker_high,
  (count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)))::BIGINT AS outliers
FROM x JOIN q USING (measure)
GROUP BY q.measure, q.taxis, q1, median, q3"""

_PAIRS = f"""{CLEANING_CTE}{_panel_cte(2015)}{_labels_cte(2016, "labels")}
, pairs AS (
  SELECT p.taxi_id, p.x, l.Y_total AS y
  FROM (SELECT taxi_id, sum(total_sum) AS x FROM panel GROUP BY taxi_id) p
  JOIN labels l USING (taxi_id)
), line AS (
  SELECT count(*) AS taxis, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(y, x) AS correlation
  FROM pairs
), pred AS (
  SELECT taxi_id, y AS actual, intercept + slope * x AS predicted FROM pairs, line
)"""

LABEL_ATTRITION_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}{_labels_cte(2016, "labels")}
, t AS (SELECT DISTINCT taxi_id FROM panel)
SELECT count(*)::BIGINT AS taxis, count(*) FILTER (WHERE l.taxi_id IS NULL)::BIGINT AS unlabelled,
  round(CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE l.taxi_id IS NULL))::DOUBLE / count(*) ELSE 0.0 END, 6)
    AS unlabelled_share
FROM t LEFT JOIN labels l USING (taxi_id)"""

YEAR_OVER_YEAR_SQL = f"""{_PAIRS}
SELECT taxis::BIGINT AS taxis, round(slope, 6) AS slope, round(intercept, 6) AS intercept,
  round(correlation, 6) AS correlation
FROM line"""

REGRESSION_METRICS_SQL = f"""{_PAIRS}
SELECT count(*)::BIGINT AS taxis, round(avg((predicted - actual) ^ 2), 6) AS mse,
  round(avg(abs(predicted - actual)), 6) AS mae,
  round(avg(abs(predicted - actual) / actual) FILTER (WHERE actual <> 0), 6) AS ratio,
  round(CASE WHEN avg(actual) <> 0 THEN avg(abs(predicted - actual)) / avg(actual) END, 6) AS ratio2,
  (count(*) FILTER (WHERE actual = 0))::BIGINT AS zero_labels
FROM pred"""

RESIDUALS_SQL = f"""{_PAIRS}
SELECT taxi_id, round(actual, 6) AS actual, round(predicted, 6) AS predicted,
  round(predicted - actual, 6) AS residual
FROM pred"""

RANKED_PREDICTIONS_SQL = f"""{_PAIRS}
SELECT taxi_id, row_number() OVER (ORDER BY actual, taxi_id)::BIGINT AS position, round(actual, 6) AS actual,
  round(predicted, 6) AS predicted
FROM pred"""

_TWO_YEARS = f"""{CLEANING_CTE}{_labels_cte(2015, "l1")}{_labels_cte(2016, "l2")}
, both_years AS (SELECT taxi_id FROM l1 JOIN l2 USING (taxi_id))
, series AS (
  SELECT taxi_id, p.range::INTEGER AS period,
    CASE WHEN p.range <= 12 THEN [Y_1, Y_2, Y_3, Y_4, Y_5, Y_6, Y_7, Y_8, Y_9, Y_10, Y_11, Y_12][p.range] END AS r1
  FROM l1 JOIN both_years USING (taxi_id), range(1, 13) p
  UNION ALL
  SELECT taxi_id, (p.range + 12)::INTEGER,
    [Y_1, Y_2, Y_3, Y_4, Y_5, Y_6, Y_7, Y_8, Y_9, Y_10, Y_11, Y_12][p.range]
  FROM l2 JOIN both_years USING (taxi_id), range(1, 13) p
)"""

MULTI_YEAR_PANEL_SQL = f"""{_TWO_YEARS}
SELECT taxi_id, period, round(r1, 6) AS revenue FROM series"""

COHORT_FILTER_SQL = f"""{_TWO_YEARS}
SELECT taxi_id, period, round(r1, 6) AS revenue FROM series
WHERE taxi_id IN (SELECT taxi_id FROM taxi_cohorts WHERE cohort = 'test')
  AND taxi_id NOT IN (SELECT taxi_id FROM taxi_cohorts WHERE cohort = 'excluded')"""

_MATRIX_COLUMNS = ", ".join(
    f"list({m} ORDER BY month) AS {m}" if m in ("count", "max_break_hrs", "avg_break_hrs")
    else f"list(round({m}, 6) ORDER BY month) AS {m}"
    for m in [
        "count", "total_daytime0", "total_daytime1", "max_break_hrs", "avg_break_hrs", "miles_mean", "total_25p",
        "total_50p", "total_75p", "total_mean", "seconds_mean", "total_sum", "total_workday0", "total_workday1",
    ]
)

BUILD_FEATURE_MATRIX_SQL = f"""{CLEANING_CTE}{_panel_cte(2015)}
SELECT taxi_id, {_MATRIX_COLUMNS} FROM panel GROUP BY taxi_id"""

DATASET_ROUNDTRIP_SQL = BUILD_FEATURE_MATRIX_SQL
