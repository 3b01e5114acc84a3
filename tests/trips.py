"""Builders of small trip tables for tests (all values are made up for the tests)."""

import datetime as dt

from fleetcast.schema import TRIP_COLUMNS, TRIP_SCHEMA


def trip(taxi=1, start=dt.datetime(2015, 3, 9, 18, 15), seconds=900.0, miles=3.2, fare=11.25, tips=2.0, tolls=0.0,
         extras=1.0, total=14.25, payment="Credit Card", company="Company 7", lat1=None, lon1=None, lat2=None, lon2=None,
         end=None):
    end = end if end is not None else (start + dt.timedelta(seconds=seconds) if seconds is not None else None)
    return (taxi, start, end, seconds, miles, fare, tips, tolls, extras, total, payment, company, lat1, lon1, lat2, lon2)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA).select(*TRIP_COLUMNS)
