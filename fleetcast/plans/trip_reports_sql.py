"""Reference SQL (DuckDB dialect) for the trip jobs, used to test them.

Each constant is a complete query over tables registered under their own
names (``trip_log``, ``fare_rules``, ...).  Doubles are rounded to six places
as the jobs' reports are.
"""

TRIP_COLUMN_LIST = """taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips,
  tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
  dropoff_centroid_latitude, dropoff_centroid_longitude"""

# Straight-line distance between centroids, 0 when a coordinate is missing.
MODEL_MILES_EXPR = """CASE WHEN pickup_centroid_latitude IS NULL OR pickup_centroid_longitude IS NULL
    OR dropoff_centroid_latitude IS NULL OR dropoff_centroid_longitude IS NULL THEN 0.0
  ELSE 7918.0 * asin(sqrt(pow(sin(radians(dropoff_centroid_latitude - pickup_centroid_latitude) / 2), 2)
    + cos(radians(pickup_centroid_latitude)) * cos(radians(dropoff_centroid_latitude))
    * pow(sin(radians(dropoff_centroid_longitude - pickup_centroid_longitude) / 2), 2))) END"""

# Trip rows with the fare model and the rule flag; reads a relation named src.
FARE_FLAGS_CTE = f"""
modelled_a AS (
  SELECT *, {MODEL_MILES_EXPR} AS model_miles FROM src
), modelled_b AS (
  SELECT *, 3.25::DOUBLE + 2.25::DOUBLE * greatest(trip_miles, model_miles)
            + 0.25::DOUBLE * trip_seconds / 36.0::DOUBLE + 3.5::DOUBLE AS model_fare
  FROM modelled_a
), modelled_c AS (
  SELECT *, abs(fare - model_fare) AS abs_fare_diff FROM modelled_b
), modelled AS (
  SELECT *, CASE WHEN model_fare = 0 THEN NULL ELSE abs_fare_diff / abs(model_fare) END AS abs_pct_diff
  FROM modelled_c
), fare_flagged AS (
  SELECT m.*, CASE WHEN EXISTS (
      SELECT 1 FROM fare_rules r
      WHERE m.trip_total <= r.total_at_most
        AND (CASE r.measure WHEN 'abs_fare_diff' THEN m.abs_fare_diff
                            WHEN 'abs_pct_diff' THEN m.abs_pct_diff END) >= r.at_least)
    THEN 1 ELSE 0 END::INTEGER AS Model_outliers
  FROM modelled m
)"""

BUCKET_EXPR = """(CASE WHEN trip_seconds >= 3600 THEN floor(trip_seconds / 3600) * 3600
       WHEN trip_seconds >= 0 THEN floor(trip_seconds / 600) * 600 END)::BIGINT"""

# The cleaning chain: ends with relations passing (rows entering the outlier
# step), fences, flagged and clean.
CLEANING_CTE = f"""
WITH dedup AS (
  SELECT {TRIP_COLUMN_LIST} FROM trip_log GROUP BY ALL HAVING count(*) = 1
), src AS (
  SELECT *, year(trip_start_timestamp)::INTEGER AS yr,
    CASE WHEN trip_total <= 0.1 THEN 2 WHEN trip_miles >= 1000 THEN 3 WHEN extras >= 100 THEN 4
         WHEN trip_seconds IS NULL THEN 5 WHEN trip_total IS NULL THEN 6 END AS drop_step
  FROM dedup
), {FARE_FLAGS_CTE.strip()}, staged AS (
  SELECT *, {BUCKET_EXPR} AS bucket_start_s FROM fare_flagged
), passing AS (
  SELECT * FROM staged WHERE drop_step IS NULL
), fences AS (
  SELECT yr, bucket_start_s, count(*) AS fit_rows,
         quantile_cont(ln(trip_total), 0.25) AS q1, quantile_cont(ln(trip_total), 0.75) AS q3
  FROM passing WHERE bucket_start_s IS NOT NULL AND trip_total > 0 GROUP BY ALL
), flagged AS (
  SELECT p.*, CASE WHEN p.bucket_start_s IS NOT NULL AND p.trip_total > 0
      AND (ln(p.trip_total) < f.q1 - 1.5 * (f.q3 - f.q1) OR ln(p.trip_total) > f.q3 + 1.5 * (f.q3 - f.q1))
    THEN 1 ELSE 0 END::INTEGER AS IQR_outlier
  FROM passing p LEFT JOIN fences f USING (yr, bucket_start_s)
), clean AS (
  SELECT * FROM flagged WHERE NOT (Model_outliers = 1 AND IQR_outlier = 1)
)"""

CLEAN_TRIPS_SQL = f"""{CLEANING_CTE}
SELECT taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips, tolls, extras,
  trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
  dropoff_centroid_latitude, dropoff_centroid_longitude, round(model_miles, 6) AS model_miles,
  round(model_fare, 6) AS model_fare, round(abs_fare_diff, 6) AS abs_fare_diff,
  round(abs_pct_diff, 6) AS abs_pct_diff, Model_outliers, IQR_outlier
FROM clean"""

MONTHLY_CLEAN_REVENUE_SQL = f"""{CLEANING_CTE}
SELECT taxi_id, month(trip_start_timestamp)::INTEGER AS month, count(*)::BIGINT AS trip_count,
  round(sum(trip_total), 6) AS total_sum
FROM clean WHERE yr = 2015 GROUP BY ALL"""

CLEANING_AUDIT_SQL = f"""{CLEANING_CTE}, raw AS (
  SELECT year(trip_start_timestamp)::INTEGER AS yr, count(*) AS n FROM trip_log GROUP BY ALL
), counts AS (
  SELECT raw.yr, raw.n AS n_raw,
    (SELECT count(*) FROM staged s WHERE s.yr = raw.yr) AS n_dedup,
    (SELECT count(*) FROM staged s WHERE s.yr = raw.yr AND drop_step = 2) AS n2,
    (SELECT count(*) FROM staged s WHERE s.yr = raw.yr AND drop_step = 3) AS n3,
    (SELECT count(*) FROM staged s WHERE s.yr = raw.yr AND drop_step = 4) AS n4,
    (SELECT count(*) FROM staged s WHERE s.yr = raw.yr AND drop_step = 5) AS n5,
    (SELECT count(*) FROM staged s WHERE s.yr = raw.yr AND drop_step = 6) AS n6,
    (SELECT count(*) FROM flagged f WHERE f.yr = raw.yr AND Model_outliers = 1 AND IQR_outlier = 1) AS n7
  FROM raw
), steps AS (
  SELECT yr, 1 AS step_no, 'duplicates' AS step, n_raw AS rows_before, n_dedup AS rows_after FROM counts
  UNION ALL SELECT yr, 2, 'total_at_most_0.1', n_dedup, n_dedup - n2 FROM counts
  UNION ALL SELECT yr, 3, 'miles_at_least_1000', n_dedup - n2, n_dedup - n2 - n3 FROM counts
  UNION ALL SELECT yr, 4, 'extras_at_least_100', n_dedup - n2 - n3, n_dedup - n2 - n3 - n4 FROM counts
  UNION ALL SELECT yr, 5, 'null_seconds', n_dedup - n2 - n3 - n4, n_dedup - n2 - n3 - n4 - n5 FROM counts
  UNION ALL SELECT yr, 6, 'null_total', n_dedup - n2 - n3 - n4 - n5, n_dedup - n2 - n3 - n4 - n5 - n6 FROM counts
  UNION ALL SELECT yr, 7, 'both_flags', n_dedup - n2 - n3 - n4 - n5 - n6, n_dedup - n2 - n3 - n4 - n5 - n6 - n7
  FROM counts
)
SELECT yr AS year, step_no::INTEGER AS step_no, step, rows_before::BIGINT AS rows_before,
  rows_after::BIGINT AS rows_after,
  round(CASE WHEN rows_before > 0 THEN 1.0 - rows_after::DOUBLE / rows_before ELSE 0.0 END, 6) AS dropped_share
FROM steps"""

FENCE_REPORT_SQL = f"""{CLEANING_CTE}
SELECT f.yr AS year, f.bucket_start_s,
  (f.bucket_start_s + CASE WHEN f.bucket_start_s >= 3600 THEN 3600 ELSE 600 END)::BIGINT AS bucket_end_s,
  count(*)::BIGINT AS trips,
  round(exp(any_value(q1) - 1.5 * (any_value(q3) - any_value(q1))), 6) AS lower,
  round(exp(any_value(q3) + 1.5 * (any_value(q3) - any_value(q1))), 6) AS upper,
  round(avg(fare), 6) AS avg_fare, round(avg(model_fare), 6) AS avg_model_fare,
  round(sum(IQR_outlier)::DOUBLE / count(*), 6) AS outside_share
FROM flagged f LEFT JOIN fences USING (yr, bucket_start_s)
WHERE f.bucket_start_s IS NOT NULL
GROUP BY f.yr, f.bucket_start_s"""

DROP_ALL_DUPLICATES_SQL = f"""
SELECT {TRIP_COLUMN_LIST} FROM trip_log GROUP BY ALL HAVING count(*) = 1"""

DROP_AT_THRESHOLD_SQL = """
SELECT * FROM trip_log WHERE trip_miles IS NULL OR trip_miles < 1000"""

DROP_ZERO_OR_NULL_SQL = """
SELECT * FROM trip_log WHERE trip_total IS NOT NULL AND trip_total <> 0"""

FARE_RULE_FLAGS_SQL = f"""
WITH src AS (SELECT * FROM trip_log), {FARE_FLAGS_CTE.strip()}
SELECT {TRIP_COLUMN_LIST}, round(model_miles, 6) AS model_miles, round(model_fare, 6) AS model_fare,
  round(abs_fare_diff, 6) AS abs_fare_diff, round(abs_pct_diff, 6) AS abs_pct_diff, Model_outliers
FROM fare_flagged"""

FARE_RULE_REPORT_SQL = f"""
WITH src AS (SELECT * FROM trip_log), {FARE_FLAGS_CTE.strip()}, hits AS (
  SELECT r.rule_id, r.measure,
    (SELECT count(*) FROM modelled m WHERE m.trip_total <= r.total_at_most
       AND (CASE r.measure WHEN 'abs_fare_diff' THEN m.abs_fare_diff
                           WHEN 'abs_pct_diff' THEN m.abs_pct_diff END) >= r.at_least)::BIGINT AS hits,
    (SELECT count(*) FROM trip_log)::BIGINT AS rows
  FROM fare_rules r
)
SELECT rule_id, measure, hits, rows, round(CASE WHEN rows > 0 THEN hits::DOUBLE / rows ELSE 0.0 END, 6) AS share
FROM hits"""

HAVERSINE_MILES_SQL = f"""
SELECT {TRIP_COLUMN_LIST}, round({MODEL_MILES_EXPR}, 6) AS model_miles FROM trip_log"""

DURATION_BUCKETS_SQL = f"""
SELECT bucket_start_s, (bucket_start_s + CASE WHEN bucket_start_s >= 3600 THEN 3600 ELSE 600 END)::BIGINT
  AS bucket_end_s, count(*)::BIGINT AS trips
FROM (SELECT {BUCKET_EXPR} AS bucket_start_s FROM trip_log)
WHERE bucket_start_s IS NOT NULL GROUP BY ALL"""

LOG_IQR_FLAGS_SQL = f"""
WITH b AS (
  SELECT *, year(trip_start_timestamp) AS yr, {BUCKET_EXPR} AS bucket_start_s FROM trip_log
), fences AS (
  SELECT yr, bucket_start_s, quantile_cont(ln(trip_total), 0.25) AS q1, quantile_cont(ln(trip_total), 0.75) AS q3
  FROM b WHERE bucket_start_s IS NOT NULL AND trip_total > 0 GROUP BY ALL
)
SELECT {TRIP_COLUMN_LIST}, bucket_start_s,
  CASE WHEN bucket_start_s IS NOT NULL AND trip_total > 0
    AND (ln(trip_total) < q1 - 1.5 * (q3 - q1) OR ln(trip_total) > q3 + 1.5 * (q3 - q1))
  THEN 1 ELSE 0 END::INTEGER AS IQR_outlier
FROM b LEFT JOIN fences USING (yr, bucket_start_s)"""

# Observed federal holidays for every date of a relation days(d).
HOLIDAY_PREDICATE = """(
  EXISTS (SELECT 1 FROM (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) fx(m, dd, since)
          WHERE (dayofweek(d) BETWEEN 1 AND 5 AND month(d) = fx.m AND day(d) = fx.dd AND year(d) >= fx.since)
             OR (dayofweek(d) = 5 AND month(d + 1) = fx.m AND day(d + 1) = fx.dd AND year(d + 1) >= fx.since)
             OR (dayofweek(d) = 1 AND month(d - 1) = fx.m AND day(d - 1) = fx.dd AND year(d - 1) >= fx.since))
  OR (month(d) = 1 AND dayofweek(d) = 1 AND day(d) BETWEEN 15 AND 21 AND year(d) >= 1986)
  OR (month(d) = 2 AND dayofweek(d) = 1 AND day(d) BETWEEN 15 AND 21)
  OR (month(d) = 5 AND dayofweek(d) = 1 AND day(d) >= 25)
  OR (month(d) = 9 AND dayofweek(d) = 1 AND day(d) <= 7)
  OR (month(d) = 10 AND dayofweek(d) = 1 AND day(d) BETWEEN 8 AND 14)
  OR (month(d) = 11 AND dayofweek(d) = 4 AND day(d) BETWEEN 22 AND 28))"""

HOLIDAYS_CTE = f"""
bounds AS (
  SELECT min(year(trip_start_timestamp)) AS y0, max(year(trip_start_timestamp)) AS y1 FROM trip_log
), days AS (
  SELECT CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM bounds
), holidays AS (
  SELECT d AS holiday_date FROM days WHERE {HOLIDAY_PREDICATE}
)"""

FEDERAL_HOLIDAYS_SQL = f"""
WITH {HOLIDAYS_CTE.strip()}
SELECT holiday_date FROM holidays"""

WORKDAY_FLAG_SQL = f"""
WITH {HOLIDAYS_CTE.strip()}
SELECT t.*, CASE WHEN dayofweek(CAST(t.trip_start_timestamp AS DATE)) BETWEEN 1 AND 5
    AND CAST(t.trip_start_timestamp AS DATE) NOT IN (SELECT holiday_date FROM holidays)
  THEN 1 ELSE 0 END::INTEGER AS workday
FROM trip_log t"""

DAYTIME_FLAG_SQL = """
SELECT *, CASE WHEN CAST(trip_start_timestamp AS TIME) > TIME '06:00:00'
    AND CAST(trip_start_timestamp AS TIME) < TIME '19:00:00' THEN 1 ELSE 0 END::INTEGER AS daytime
FROM trip_log"""

LOAD_TRIP_RANGE_SQL = """
SELECT * FROM trip_log
WHERE trip_start_timestamp >= TIMESTAMP '2015-01-01 00:00:00'
  AND trip_start_timestamp < TIMESTAMP '2016-01-01 00:00:00'"""

NULL_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS rows FROM trip_log),
c AS (
  UNPIVOT (SELECT count(*) FILTER (WHERE taxi_id IS NULL) AS taxi_id,
    count(*) FILTER (WHERE trip_start_timestamp IS NULL) AS trip_start_timestamp,
    count(*) FILTER (WHERE trip_end_timestamp IS NULL) AS trip_end_timestamp,
    count(*) FILTER (WHERE trip_seconds IS NULL) AS trip_seconds,
    count(*) FILTER (WHERE trip_miles IS NULL) AS trip_miles,
    count(*) FILTER (WHERE fare IS NULL) AS fare,
    count(*) FILTER (WHERE tips IS NULL) AS tips,
    count(*) FILTER (WHERE tolls IS NULL) AS tolls,
    count(*) FILTER (WHERE extras IS NULL) AS extras,
    count(*) FILTER (WHERE trip_total IS NULL) AS trip_total,
    count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
    count(*) FILTER (WHERE company IS NULL) AS company,
    count(*) FILTER (WHERE pickup_centroid_latitude IS NULL) AS pickup_centroid_latitude,
    count(*) FILTER (WHERE pickup_centroid_longitude IS NULL) AS pickup_centroid_longitude,
    count(*) FILTER (WHERE dropoff_centroid_latitude IS NULL) AS dropoff_centroid_latitude,
    count(*) FILTER (WHERE dropoff_centroid_longitude IS NULL) AS dropoff_centroid_longitude
  FROM trip_log) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, rows::BIGINT AS rows, null_count::BIGINT AS null_count,
  round(CASE WHEN rows > 0 THEN null_count::DOUBLE / rows ELSE 0.0 END, 6) AS null_share,
  null_count > 0 AS has_null
FROM c, n"""

HISTOGRAM_SQL = """
WITH v AS (SELECT trip_total AS x FROM trip_log WHERE trip_total IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM v),
b AS (
  SELECT CASE WHEN s.w > 0 THEN least(floor((v.x - s.lo) / s.w) + 1, 50) ELSE 1 END::INTEGER AS bin
  FROM v, s
), bins AS (SELECT range::INTEGER AS bin FROM range(1, 51))
SELECT bins.bin, round(s.lo + (bins.bin - 1) * s.w, 6) AS bin_low, round(s.lo + bins.bin * s.w, 6) AS bin_high,
  (SELECT count(*) FROM b WHERE b.bin = bins.bin)::BIGINT AS trips
FROM bins, s"""
