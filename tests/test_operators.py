"""Hand-worked edge cases of the column functions and operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.functions.calendar import daytime_flag, is_federal_holiday, workday_flag
from fleetcast.functions.fares import FareRule
from fleetcast.functions.geo import haversine_miles
from fleetcast.operators import cleaning, features
from fleetcast.sources.trip_store import load_range
from tests.trips import trip, trips_df

RULES = [FareRule(1, 200.0, "abs_fare_diff", 50.0), FareRule(2, float("inf"), "abs_pct_diff", 1.0)]


def test_haversine_one_degree_and_missing(spark):
    df = spark.createDataFrame([(41.0, -87.0, 42.0, -87.0), (None, -87.0, 42.0, -87.0)], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    assert out[0] == pytest.approx(69.097585, abs=1e-6)
    assert out[1] == 0.0


def test_model_fare_and_rules(spark):
    df = trips_df(spark, [
        trip(miles=10.0, seconds=1440.0, fare=78.5, total=80.0),
        trip(miles=40.0, seconds=1440.0, fare=156.75, total=200.0),
        trip(miles=40.0, seconds=1440.0, fare=156.75, total=201.0),
        trip(miles=None, seconds=None, fare=None, total=None),
    ])
    out = cleaning.fare_rule_flags(df, RULES).select("model_fare", "abs_fare_diff", "Model_outliers").collect()
    assert out[0]["model_fare"] == pytest.approx(39.25)
    assert out[0]["Model_outliers"] == 1  # ratio rule, although the total is under 200
    assert out[1]["abs_fare_diff"] == pytest.approx(50.0)
    assert out[1]["Model_outliers"] == 1
    assert out[2]["Model_outliers"] == 0
    assert out[3]["model_fare"] is None and out[3]["Model_outliers"] == 0


def test_fare_rule_report_counts_each_rule(spark):
    df = trips_df(spark, [trip(miles=10.0, seconds=1440.0, fare=78.5, total=80.0), trip()])
    rows = {r.rule_id: r for r in cleaning.fare_rule_report(df, RULES).collect()}
    assert rows[1].hits == 0 and rows[2].hits == 1 and rows[2].rows == 2 and rows[2].share == 0.5


def test_duration_buckets(spark):
    secs = [599.0, 600.0, 3599.0, 3600.0, 7200.0, -1.0, None]
    df = trips_df(spark, [trip(seconds=s) for s in secs])
    got = [r.bucket_start_s for r in cleaning.with_duration_bucket(df).collect()]
    assert got == [0, 600, 3000, 3600, 7200, None, None]


def test_drop_all_duplicates_removes_every_copy(spark):
    a = trip(company=None)
    b = trip(taxi=2)
    out = cleaning.drop_all_duplicates(trips_df(spark, [a, a, b])).collect()
    assert [r.taxi_id for r in out] == [2]


def test_threshold_and_zero_drops(spark):
    df = trips_df(spark, [trip(miles=999.9), trip(miles=1000.0), trip(miles=None)])
    assert sorted([r.trip_miles for r in cleaning.drop_at_threshold(df, "trip_miles", 1000.0).collect()], key=str) == [999.9, None]
    df = trips_df(spark, [trip(total=v) for v in (0.0, None, -1.0, 2.0)])
    assert sorted(r.trip_total for r in cleaning.drop_zero_or_null(df).collect()) == [-1.0, 2.0]


def test_log_iqr_single_row_and_equal_totals_flag_nothing(spark):
    df = cleaning.with_duration_bucket(cleaning.with_year(trips_df(spark, [trip(total=5.0)] + [trip(seconds=4000.0, total=7.0)] * 4)))
    fences = cleaning.fit_log_iqr_fences(df, by=["year"])
    flagged = cleaning.flag_log_iqr(df, fences, by=["year"])
    assert [r.IQR_outlier for r in flagged.collect()] == [0] * 5


def test_log_iqr_flags_far_total(spark):
    rows = [trip(total=float(v)) for v in (10, 11, 12, 13, 14, 10000)]
    df = cleaning.with_duration_bucket(cleaning.with_year(trips_df(spark, rows)))
    flagged = cleaning.flag_log_iqr(df, cleaning.fit_log_iqr_fences(df, by=["year"]), by=["year"])
    assert {r.trip_total: r.IQR_outlier for r in flagged.collect()}[10000.0] == 1


def test_drop_flagged_needs_both(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1)], "Model_outliers int, IQR_outlier int")
    assert [tuple(r) for r in cleaning.drop_flagged(df).collect()] == [(1, 0), (0, 1)]


def test_workday_and_holidays(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 7, d, 10),) for d in (2, 3, 4)], "t timestamp_ntz")
    assert [r[0] for r in df.select(workday_flag("t")).collect()] == [1, 0, 0]


@pytest.mark.parametrize("year,dates", [
    (2015, ["01-01", "01-19", "02-16", "05-25", "07-03", "09-07", "10-12", "11-11", "11-26", "12-25"]),
    (2016, ["01-01", "01-18", "02-15", "05-30", "07-04", "09-05", "10-10", "11-11", "11-24", "12-26"]),
])
def test_federal_holidays_by_year(spark, year, dates):
    days = spark.range(1).select(F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("d"))
    got = [r.d.strftime("%m-%d") for r in days.where(is_federal_holiday(F.col("d"))).orderBy("d").collect()]
    assert got == dates


def test_new_year_observed_on_previous_friday(spark):
    df = spark.createDataFrame([(dt.date(2021, 12, 31),), (dt.date(2022, 1, 1),)], "d date")
    assert [r[0] for r in df.select(is_federal_holiday(F.col("d"))).collect()] == [True, False]


def test_daytime_is_strict(spark):
    times = [dt.datetime(2015, 1, 5, 6, 0, 0), dt.datetime(2015, 1, 5, 6, 0, 1), dt.datetime(2015, 1, 5, 18, 59, 59), dt.datetime(2015, 1, 5, 19, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(daytime_flag("t")).collect()] == [0, 1, 1, 0]


def test_load_range_end_of_day(spark):
    df = trips_df(spark, [trip(start=dt.datetime(2015, 12, 31, 0, 0)), trip(start=dt.datetime(2015, 12, 31, 8, 0)), trip(start=dt.datetime(2016, 1, 1, 0, 0))])
    assert load_range(df, year=2015).count() == 2
    assert load_range(df, start="20150101", end="20151231").count() == 2
    assert load_range(df, start="20150101", end="20151231", end_of_day=False).count() == 1
    assert load_range(df, start="20151231").count() == 3


def test_quartiles_and_shares(spark):
    rows = [trip(total=t, start=dt.datetime(2015, 3, 9 + i, 10 if i < 2 else 22)) for i, t in enumerate([1.0, 2.0, 4.0, 10.0])]
    m = features.monthly_measures(trips_df(spark, rows)).first()
    assert (m.total_25p, m.total_50p, m.total_75p, m.total_mean) == (1.75, 3.0, 5.5, 4.25)
    assert m.total_daytime1 == pytest.approx(3.0 / 17.0)
    assert m.total_daytime0 + m.total_daytime1 == pytest.approx(1.0)


def test_break_hours(spark):
    day = dt.datetime(2015, 2, 3)
    starts = [day.replace(hour=0, minute=15), day.replace(hour=0, minute=45), day.replace(hour=3), day.replace(hour=7, minute=30)]
    rows = [trip(taxi=1, start=s) for s in starts] + [trip(taxi=2, start=day.replace(hour=5, minute=m)) for m in (0, 30)]
    matrix = features.feature_matrix(features.monthly_measures(trips_df(spark, rows)))
    got = {r.taxi_id: r for r in matrix.collect()}
    assert (got[1].max_break_hrs[1], got[1].avg_break_hrs[1]) == (4, 3)
    assert (got[2].max_break_hrs[1], got[2].avg_break_hrs[1]) == (360, 360)
    assert (got[1].max_break_hrs[0], got[1].avg_break_hrs[0]) == (720, 720)
    assert got[1]["count"][0] == 0 and got[1].total_sum[0] == 0.0 and len(got[1]["count"]) == 12


def test_cleaning_audit_chain_is_consistent(spark, sf001):
    from fleetcast.plans.trip_reports import cleaning_audit, clean_trips

    audit = cleaning_audit(spark, sf001).orderBy("year", "step_no").collect()
    by_year = {}
    for r in audit:
        by_year.setdefault(r.year, []).append(r)
    clean = clean_trips(spark, sf001)
    for year, steps in by_year.items():
        assert [s.step_no for s in steps] == list(range(1, 8))
        for a, b in zip(steps, steps[1:]):
            assert a.rows_after == b.rows_before
    total_after = sum(steps[-1].rows_after for steps in by_year.values())
    assert total_after == clean.count()


def test_period_panel_on_other_tables(spark, sf001):
    """The panel runs on any entity/time/metric columns: daily periods of the events table."""
    events = spark.read.parquet(f"{sf001}/events.parquet")
    cols = dict(events.dtypes)
    if not {"user_id", "ts", "value"} <= set(cols):
        pytest.skip("events table without user_id/ts/value")
    df = events.select("user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), F.col("value").cast("double").alias("value"))
    first_year = df.agg(F.min(F.year("ts"))).first()[0]
    panel = features.period_panel(df, freq="day", periods=31, origin_year=first_year, entity="user_id", metric="value", ts="ts", miles=None, seconds=None)
    got = panel.groupBy().agg(F.count("*").alias("n"), F.sum("total_sum").alias("s")).first()
    users = df.where(F.datediff(F.to_date("ts"), F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) < 31).select("user_id").distinct().count()
    in_range = df.where(F.datediff(F.to_date("ts"), F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) < 31).agg(F.sum("value")).first()[0]
    assert got.n == 31 * df.select("user_id").distinct().count() or got.n >= 31 * users
    assert got.s == pytest.approx(in_range)


def test_period_index_frequencies(spark):
    from fleetcast.functions.calendar import period_index

    df = spark.createDataFrame([(dt.datetime(2016, 2, 1, 5, 30),)], "t timestamp_ntz")
    row = df.select(*[period_index("t", f, 2015).alias(f) for f in ("hour", "day", "week", "month", "quarter", "year")]).first()
    assert row.month == 14 and row.quarter == 5 and row.year == 2016 and row.day == 397 and row.hour == 396 * 24 + 6
    assert row.week == 58  # weeks start on the Monday on or before 1 January 2015
