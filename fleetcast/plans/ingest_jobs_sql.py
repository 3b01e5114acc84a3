r"""Reference SQL (DuckDB dialect) for the ingest jobs."""

from fleetcast.plans.trip_reports_sql import TRIP_COLUMN_LIST

_TS = r"'^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$'"
_DEC = r"'^[+-]?(\d+(\.\d*)?|\.\d+)$'"
_MONEY = r"'^\$?[+-]?(\d+(\.\d*)?|\.\d+)$'"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_TS}) THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DEC}) THEN try_cast({c} AS DOUBLE) END"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_MONEY}) THEN try_cast(ltrim({c}, '$') AS DOUBLE) END"


_PARSED = [
    ("trip_start_timestamp", _ts),
    ("trip_end_timestamp", _ts),
    ("trip_seconds", _dec),
    ("trip_miles", _dec),
    ("fare", _money),
    ("tips", _money),
    ("tolls", _money),
    ("extras", _money),
    ("trip_total", _money),
    ("pickup_centroid_latitude", _dec),
    ("pickup_centroid_longitude", _dec),
    ("dropoff_centroid_latitude", _dec),
    ("dropoff_centroid_longitude", _dec),
]

_VALUES = ",\n    ".join(f"{fn(c)} AS v_{c}" for c, fn in _PARSED)
_BAD = "\n      ".join(
    f"WHEN {c} IS NOT NULL AND {c} <> '' AND v_{c} IS NULL THEN '{c}'" for c, _ in _PARSED
)

# Parsed export rows: typed values v_<column> and the first bad column.
PARSED_CTE = f"""
parsed_a AS (
  SELECT *, {_VALUES}
  FROM trip_exports
), parsed AS (
  SELECT *, CASE
      {_BAD}
    END AS bad_column
  FROM parsed_a
), loaded AS (
  SELECT c.taxi_id, v_trip_start_timestamp AS trip_start_timestamp, v_trip_end_timestamp AS trip_end_timestamp,
    v_trip_seconds AS trip_seconds, v_trip_miles AS trip_miles, v_fare AS fare, v_tips AS tips, v_tolls AS tolls,
    v_extras AS extras, v_trip_total AS trip_total, nullif(p.payment_type, '') AS payment_type,
    nullif(p.company, '') AS company, v_pickup_centroid_latitude AS pickup_centroid_latitude,
    v_pickup_centroid_longitude AS pickup_centroid_longitude,
    v_dropoff_centroid_latitude AS dropoff_centroid_latitude,
    v_dropoff_centroid_longitude AS dropoff_centroid_longitude,
    year(v_trip_start_timestamp)::INTEGER AS year, month(v_trip_start_timestamp)::INTEGER AS month
  FROM parsed p JOIN taxi_codes c ON c.raw_id = p.taxi_id
  WHERE p.bad_column IS NULL
)"""

INGEST_TRIP_EXPORTS_SQL = f"""
WITH {PARSED_CTE.strip()}
SELECT * FROM loaded"""

EXPORT_REJECTS_SQL = f"""
WITH {PARSED_CTE.strip()}
SELECT source_file, trip_id, bad_column FROM parsed WHERE bad_column IS NOT NULL"""

INGEST_FILE_REPORT_SQL = f"""
WITH {PARSED_CTE.strip()}
SELECT source_file, count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE bad_column IS NOT NULL)::BIGINT AS rows_rejected,
  count(*) FILTER (WHERE bad_column IS NULL AND c.raw_id IS NULL)::BIGINT AS rows_unmapped,
  count(*) FILTER (WHERE bad_column IS NULL AND c.raw_id IS NOT NULL)::BIGINT AS rows_loaded
FROM parsed p LEFT JOIN taxi_codes c ON c.raw_id = p.taxi_id
GROUP BY source_file"""

_STORE = f"""SELECT {TRIP_COLUMN_LIST}, year(trip_start_timestamp)::INTEGER AS year,
  month(trip_start_timestamp)::INTEGER AS month FROM trip_log"""

RELOAD_TRIP_MONTHS_SQL = f"""
WITH {PARSED_CTE.strip()}, store AS ({_STORE})
SELECT * FROM store s
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.year = s.year AND l.month = s.month)
UNION ALL
SELECT * FROM loaded"""

MERGE_NEW_TRIPS_SQL = f"""
WITH {PARSED_CTE.strip()}, store AS ({_STORE})
SELECT * FROM store
UNION ALL
(SELECT * FROM loaded EXCEPT SELECT * FROM store)"""

_EXPORT_COLUMNS = [
    "trip_id", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "pickup_community_area", "fare", "tips", "tolls", "extras", "trip_total", "payment_type", "company",
    "pickup_centroid_latitude", "pickup_centroid_longitude", "dropoff_centroid_latitude",
    "dropoff_centroid_longitude", "source_file",
]

EXPORT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE {c} IS NULL OR {c} = '')::BIGINT AS null_count,
  round(CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {c} IS NULL OR {c} = ''))::DOUBLE / count(*)
    ELSE 0.0 END, 6) AS null_share
FROM trip_exports"""
    for c in _EXPORT_COLUMNS
)

CSV_SCAN_SQL = f"""
SELECT {TRIP_COLUMN_LIST} FROM trip_exports"""

ID_MAPPING_SCAN_SQL = """
SELECT taxi_id, raw_id FROM taxi_codes"""

STREAM_TRIP_EXPORTS_SQL = INGEST_TRIP_EXPORTS_SQL

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH {PARSED_CTE.strip()}
SELECT taxi_id, year, month, count(*)::BIGINT AS trips, round(coalesce(sum(trip_total), 0.0), 6) AS revenue
FROM loaded GROUP BY taxi_id, year, month"""


def _stream_fare_flags() -> str:
    from fleetcast.plans.trip_reports_sql import FARE_FLAGS_CTE

    return f"""
WITH {PARSED_CTE.strip()}, src AS (SELECT * FROM loaded), {FARE_FLAGS_CTE.strip()}
SELECT {TRIP_COLUMN_LIST}, year, month, round(model_miles, 6) AS model_miles, round(model_fare, 6) AS model_fare,
  round(abs_fare_diff, 6) AS abs_fare_diff, round(abs_pct_diff, 6) AS abs_pct_diff, Model_outliers
FROM fare_flagged"""


STREAM_FARE_RULE_FLAGS_SQL = _stream_fare_flags()
