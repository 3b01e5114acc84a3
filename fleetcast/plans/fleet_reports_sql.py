"""Reference SQL (DuckDB dialect) for the fleet reports."""

from fleetcast.plans.ingest_jobs_sql import PARSED_CTE
from fleetcast.plans.trip_reports_sql import CLEANING_CTE

TAXI_SHIFTS_SQL = f"""{CLEANING_CTE}
, t AS (
  SELECT taxi_id, trip_start_timestamp AS s, greatest(trip_start_timestamp, trip_end_timestamp) AS e, trip_total FROM clean
), b AS (
  SELECT *, max(e) OVER (PARTITION BY taxi_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t
), n AS (
  SELECT *, sum(CASE WHEN s - before >= INTERVAL 8 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY taxi_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift,
    greatest(0, epoch(e) - epoch(greatest(s, before))) / 3600 AS busy
  FROM b
)
SELECT taxi_id, min(s) AS shift_start, max(e) AS shift_end, count(*)::BIGINT AS trips, round(sum(trip_total), 6) AS revenue,
  round(sum(busy), 6) AS busy_hours,
  round(CASE WHEN max(e) > min(s) THEN sum(trip_total) / ((epoch(max(e)) - epoch(min(s))) / 3600) END, 6) AS revenue_per_hour
FROM n GROUP BY taxi_id, shift"""


_DRIFT_VALUES = "unnest(['trip_seconds', 'trip_miles', 'fare', 'tips', 'tolls', 'extras', 'trip_total']) AS measure, unnest([trip_seconds, trip_miles, fare, tips, tolls, extras, trip_total]) AS x"

EXPORT_DRIFT_SQL = f"""
WITH {PARSED_CTE.strip()}, v AS (
  SELECT date_trunc('month', trip_start_timestamp)::DATE AS month, 1 AS new, {_DRIFT_VALUES} FROM loaded
  UNION ALL
  SELECT (date_trunc('month', trip_start_timestamp) + INTERVAL 1 YEAR)::DATE, 0, {_DRIFT_VALUES} FROM trip_log
), c AS (
  SELECT *, count(x) FILTER (WHERE new = 1) OVER upto / nullif(count(x) FILTER (WHERE new = 1) OVER whole, 0)
    - count(x) FILTER (WHERE new = 0) OVER upto / nullif(count(x) FILTER (WHERE new = 0) OVER whole, 0) AS apart
  FROM v WINDOW whole AS (PARTITION BY month, measure), upto AS (PARTITION BY month, measure ORDER BY x NULLS FIRST)
)
SELECT month, measure, sum(new)::BIGINT AS new_trips, sum(1 - new)::BIGINT AS earlier_trips,
  round(count(*) FILTER (WHERE new = 1 AND x IS NULL) / sum(new), 6) AS new_null_share,
  round(count(*) FILTER (WHERE new = 0 AND x IS NULL) / nullif(sum(1 - new), 0), 6) AS earlier_null_share,
  round(max(abs(apart)), 6) AS distance
FROM c GROUP BY month, measure HAVING sum(new) > 0"""
