"""Calendar expressions on zone-less wall-clock timestamps.

Everything is computed from the date and time fields of a ``timestamp_ntz``
value, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# US federal holidays on a fixed date: (month, day, first year observed).
# A Saturday date is observed on the Friday before, a Sunday on the Monday after.
FIXED_DATE_HOLIDAYS = [
    (1, 1, None),  # New Year's Day
    (6, 19, 2021),  # Juneteenth
    (7, 4, None),  # Independence Day
    (11, 11, None),  # Veterans Day
    (12, 25, None),  # Christmas Day
]

# US federal holidays on the n-th weekday of a month:
# (month, weekday with 1 = Sunday ... 7 = Saturday, n or -1 for the last, first year).
NTH_WEEKDAY_HOLIDAYS = [
    (1, 2, 3, 1986),  # Martin Luther King Jr. Day: third Monday of January
    (2, 2, 3, None),  # Washington's Birthday: third Monday of February
    (5, 2, -1, None),  # Memorial Day: last Monday of May
    (9, 2, 1, None),  # Labor Day: first Monday of September
    (10, 2, 2, None),  # Columbus Day: second Monday of October
    (11, 5, 4, None),  # Thanksgiving: fourth Thursday of November
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_date(d: Column, month: int, day: int, since: int | None) -> Column:
    cond = (F.month(d) == month) & (F.dayofmonth(d) == day)
    if since is not None:
        cond = cond & (F.year(d) >= since)
    return cond


def is_federal_holiday(date) -> Column:
    """True when ``date`` is an observed US federal holiday."""
    d = _col(date)
    dow = F.dayofweek(d)
    weekday = dow.between(2, 6)
    cond = F.lit(False)
    for month, day, since in FIXED_DATE_HOLIDAYS:
        on_day = weekday & _is_date(d, month, day, since)
        friday_before = (dow == 6) & _is_date(F.date_add(d, 1), month, day, since)
        monday_after = (dow == 2) & _is_date(F.date_sub(d, 1), month, day, since)
        cond = cond | on_day | friday_before | monday_after
    dom = F.dayofmonth(d)
    for month, wd, n, since in NTH_WEEKDAY_HOLIDAYS:
        if n > 0:
            in_week = dom.between(7 * (n - 1) + 1, 7 * n)
        else:
            in_week = F.month(F.date_add(d, 7)) != month
        rule = (F.month(d) == month) & (dow == wd) & in_week
        if since is not None:
            rule = rule & (F.year(d) >= since)
        cond = cond | rule
    return cond


def start_date(ts="trip_start_timestamp") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def workday_flag(ts="trip_start_timestamp") -> Column:
    """1 when the date is Monday to Friday and not a federal holiday, else 0."""
    d = start_date(ts)
    return F.when(F.dayofweek(d).between(2, 6) & ~is_federal_holiday(d), 1).otherwise(0).cast("int")


def daytime_flag(ts="trip_start_timestamp", night_end: int = 6, night_start: int = 19) -> Column:
    """1 when the time of day is strictly between ``night_end`` and ``night_start`` o'clock."""
    t = _col(ts)
    midnight = F.to_date(t).cast("timestamp_ntz")
    lower = midnight + F.make_dt_interval(F.lit(0), F.lit(night_end))
    upper = midnight + F.make_dt_interval(F.lit(0), F.lit(night_start))
    return F.when((t > lower) & (t < upper), 1).otherwise(0).cast("int")


def hour_index(ts="trip_start_timestamp") -> Column:
    """Whole hours since 1970-01-01 00:00 of the wall clock (start truncated to the hour)."""
    t = _col(ts)
    return (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)).cast(
        "bigint"
    )


# Calendar frequencies understood by :func:`period_index`.
FREQUENCIES = ("hour", "day", "week", "month", "quarter", "year")


def period_index(ts, freq: str = "month", origin_year: int | None = None) -> Column:
    """1-based integer index of the calendar period holding a wall-clock timestamp.

    ``month`` and ``quarter`` count within ``origin_year`` when given (month 13
    is January of the next year) and are the plain calendar number otherwise;
    ``year`` is the calendar year; ``hour``, ``day`` and ``week`` (Monday
    weeks) count from 1 January of ``origin_year`` (or 1970 when not given).
    """
    t = _col(ts)
    base_year = origin_year if origin_year is not None else 1970
    origin = F.make_date(F.lit(base_year), F.lit(1), F.lit(1))
    days = F.datediff(F.to_date(t), origin)
    if freq == "hour":
        return (days.cast("bigint") * 24 + F.hour(t) + 1).cast("bigint")
    if freq == "day":
        return (days + 1).cast("bigint")
    if freq == "week":
        monday = F.date_sub(origin, F.weekday(origin))
        return (F.floor(F.datediff(F.to_date(t), monday) / 7) + 1).cast("bigint")
    offset = 0 if origin_year is None else None
    if freq == "month":
        if offset == 0:
            return F.month(t).cast("bigint")
        return ((F.year(t) - base_year) * 12 + F.month(t)).cast("bigint")
    if freq == "quarter":
        if offset == 0:
            return F.quarter(t).cast("bigint")
        return ((F.year(t) - base_year) * 4 + F.quarter(t)).cast("bigint")
    if freq == "year":
        return F.year(t).cast("bigint")
    raise ValueError(f"unknown frequency {freq!r}; use one of {FREQUENCIES}")


def period_number(ts, freq: str, year: int) -> Column:
    """1-based number of the period holding a timestamp, counted from the one that holds 1 January of ``year``."""
    return F.year(_col(ts)) - year + 1 if freq == "year" else period_index(ts, freq, year)


def periods_in(freq: str, first_year: int, last_year: int) -> int:
    """How many periods there are from 1 January of the first year to the end of the last one."""
    first, last = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    days, years = (last - first).days + 1, last_year - first_year + 1
    weeks = ((last - first).days + first.weekday()) // 7 + 1
    return {"hour": 24 * days, "day": days, "week": weeks, "month": 12 * years, "quarter": 4 * years, "year": years}[freq]
