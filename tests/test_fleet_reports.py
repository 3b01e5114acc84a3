"""Shifts, fitted tariffs and drift of exports, on made-up trips and against reference solutions."""

import datetime as dt

import numpy as np
import pytest
from fleetcast.operators import shifts
from tests.trips import trip, trips_df


def at(hour, minute=0, day=9):
    return dt.datetime(2015, 3, day, hour, minute)


def test_a_long_rest_ends_a_shift(spark):
    rows = [
        trip(start=at(8), end=at(8, 30), total=10.0),
        trip(start=at(8, 15), end=at(9), total=20.0),
        trip(start=at(17), end=at(17, 15), total=5.0),
        # Across midnight, with a long trip that outlasts the next day's first one.
        trip(taxi=2, start=at(23), end=at(2, day=10), total=30.0),
        trip(taxi=2, start=at(1, day=10), end=at(1, 30, day=10), total=1.0),
        trip(taxi=2, start=at(9, 59, day=10), end=at(9, day=10), total=1.0),
        trip(taxi=3, start=at(5), end=at(4), total=7.0),
    ]
    found = sorted(tuple(r) for r in shifts.taxi_shifts(trips_df(spark, rows)).collect())
    assert found == [
        (1, at(8), at(9), 2, 30.0, 1.0, 30.0),
        (1, at(17), at(17, 15), 1, 5.0, 0.25, 20.0),
        (2, at(23), at(9, 59, day=10), 3, 32.0, 3.0, pytest.approx(32 / (10 + 59 / 60))),
        (3, at(5), at(5), 1, 7.0, 0.0, None),
    ]
    assert shifts.taxi_shifts(trips_df(spark, [])).count() == 0
