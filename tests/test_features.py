"""Panels, labels and forecasts on small made-up trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.functions.calendar import FREQUENCIES
from fleetcast.operators import features
from tests.trips import trip, trips_df

STARTS = [dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 3, 23), dt.datetime(2016, 1, 4), dt.datetime(2016, 7, 9, 12), dt.datetime(2016, 12, 31, 23)]


@pytest.fixture(scope="module")
def trips(spark):
    return trips_df(spark, [trip(taxi=1 + k % 2, start=start, total=10.0 + k) for k, start in enumerate(STARTS)]).cache()


def test_panels_of_every_frequency_hold_all_revenue(trips):
    total = trips.agg(F.sum("trip_total")).first()[0]
    for freq in FREQUENCIES:
        panel = features.period_panel(trips, freq)
        assert panel.agg(F.sum("total_sum")).first()[0] == pytest.approx(total), freq


def test_weekly_labels_are_cut_at_the_ends_of_the_year(trips):
    labels = features.period_labels(trips, 2016)
    assert labels.columns == ["taxi_id", "Y_total", *[f"Y_{n}" for n in range(1, 54)]]
    rows = {r.taxi_id: r for r in labels.collect()}
    assert (rows[1].Y_1, rows[1].Y_2, rows[1].Y_53) == (10.0, 12.0, 14.0)
    assert (rows[2].Y_1, rows[2].Y_2, rows[2].Y_total) == (11.0, 0.0, 24.0)
