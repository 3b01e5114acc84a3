"""The monthly run on made-up trips, and its revenue columns on stored tables."""

import datetime as dt

import numpy as np
import pytest
from fleetcast.plans import monthly_run
from tests.trips import trips_df


class CleanTrips:
    """Trips that count as clean already."""

    def __init__(self, spark, rows):
        self.spark, self.trip_log = spark, trips_df(spark, rows)

    def clean_year(self, year):
        return self.trip_log.where(f"year(trip_start_timestamp) = {year}")


def test_no_clean_trips_give_no_forecasts(spark, tmp_path):
    assert monthly_run.forecast_next_month(CleanTrips(spark, []), str(tmp_path)).collect() == []


def test_a_repeated_run_gives_the_same_forecasts(spark, odd, tmp_path):
    first, second = (monthly_run.next_month_forecast(spark, odd, str(tmp_path)).orderBy("taxi_id").collect() for _ in range(2))
    assert first and [r[:4] for r in map(tuple, first)] == [r[:4] for r in map(tuple, second)]
    assert {r.target_month for r in first} == {dt.date(2017, 7, 1)}
