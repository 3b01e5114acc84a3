"""Per-taxi monthly measures, the feature matrix and revenue labels.

The panel is built from one aggregate over (taxi, month): every measure,
including the exact quartiles and the set of active hours used for the
break-hour gaps, comes out of the same shuffle, with map-side partial
aggregation.  A second, tiny aggregate by taxi lays the twelve months out
as arrays; absent months are filled there, so no densifying join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.calendar import daytime_flag, hour_index, period_number, periods_in, workday_flag
from fleetcast.schema import ENTITY, INTEGER_MEASURES, MEASURES, METRIC, START

# Break-hour values of a month with one active hour and with none.
ONE_HOUR_BREAK = 360
NO_TRIP_BREAK = 720


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def monthly_measures(
    clean: DataFrame,
    entity: str = ENTITY,
    metric: str = METRIC,
    ts: str = START,
    period: Column | None = None,
    miles: str | None = "trip_miles",
    seconds: str | None = "trip_seconds",
) -> DataFrame:
    """The fourteen measures for each (entity, period) with at least one trip.

    ``period`` defaults to the calendar month of ``ts`` (see
    :func:`fleetcast.functions.calendar.period_index` for other
    frequencies); the output column is named ``month`` either way.  Tables
    without distance or duration columns pass ``miles=None`` or
    ``seconds=None`` and get zeros.  The active-hour set of a period is
    bounded by the hours it spans (744 for a month), so collecting it is
    bounded whatever the number of trips.
    """
    total = F.col(metric)
    per = period if period is not None else F.month(F.col(ts))
    df = clean.select(
        F.col(entity).alias("taxi_id"),
        per.cast("int").alias("month"),
        total.alias("__total"),
        (F.col(miles) if miles else F.lit(None).cast("double")).alias("__miles"),
        (F.col(seconds) if seconds else F.lit(None).cast("double")).alias("__seconds"),
        daytime_flag(ts).alias("__day"),
        workday_flag(ts).alias("__work"),
        hour_index(ts).alias("__hour"),
    )
    t = F.col("__total")
    agg = df.groupBy("taxi_id", "month").agg(
        F.count(t).alias("count"),
        F.sum(t).alias("__sum"),
        F.avg(t).alias("__mean"),
        F.percentile(t, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"),
        F.avg("__miles").alias("__miles_mean"),
        F.avg("__seconds").alias("__seconds_mean"),
        F.sum(F.when(F.col("__day") == 1, t)).alias("__d1"),
        F.sum(F.when(F.col("__day") == 0, t)).alias("__d0"),
        F.sum(F.when(F.col("__work") == 1, t)).alias("__w1"),
        F.sum(F.when(F.col("__work") == 0, t)).alias("__w0"),
        F.array_sort(F.collect_set("__hour")).alias("__hours"),
    )
    hours = F.col("__hours")
    n = F.size(hours)
    gaps = F.zip_with(F.slice(hours, F.lit(2), n - 1), F.slice(hours, F.lit(1), n - 1), lambda a, b: a - b)
    max_gap = F.when(n > 1, F.array_max(gaps)).otherwise(F.lit(ONE_HOUR_BREAK))
    avg_gap = F.when(n > 1, F.floor((F.element_at(hours, -1) - F.element_at(hours, 1)) / (n - 1))).otherwise(
        F.lit(ONE_HOUR_BREAK)
    )
    s = F.coalesce(F.col("__sum"), F.lit(0.0))
    return agg.select(
        "taxi_id",
        "month",
        F.col("count").cast("bigint").alias("count"),
        _share(F.col("__d0"), s).alias("total_daytime0"),
        _share(F.col("__d1"), s).alias("total_daytime1"),
        max_gap.cast("bigint").alias("max_break_hrs"),
        avg_gap.cast("bigint").alias("avg_break_hrs"),
        F.coalesce(F.col("__miles_mean"), F.lit(0.0)).alias("miles_mean"),
        F.coalesce(F.col("__q")[0], F.lit(0.0)).cast("double").alias("total_25p"),
        F.coalesce(F.col("__q")[1], F.lit(0.0)).cast("double").alias("total_50p"),
        F.coalesce(F.col("__q")[2], F.lit(0.0)).cast("double").alias("total_75p"),
        F.coalesce(F.col("__mean"), F.lit(0.0)).alias("total_mean"),
        F.coalesce(F.col("__seconds_mean"), F.lit(0.0)).alias("seconds_mean"),
        s.alias("total_sum"),
        _share(F.col("__w0"), s).alias("total_workday0"),
        _share(F.col("__w1"), s).alias("total_workday1"),
    )


def _fill_value(measure: str) -> Column:
    if measure in ("max_break_hrs", "avg_break_hrs"):
        return F.lit(NO_TRIP_BREAK).cast("bigint")
    if measure in INTEGER_MEASURES:
        return F.lit(0).cast("bigint")
    return F.lit(0.0)


def _month_value(name: str):
    def value(m: Column) -> Column:
        return F.coalesce(F.col("__m")[m][name], _fill_value(name))

    return value


def feature_matrix(measures: DataFrame, months: int = 12, first: int = 1) -> DataFrame:
    """One row per taxi; each measure becomes an array over periods ``first``..``first + months - 1``.

    Months without trips take 0 (720 for the break hours).  The per-taxi
    collect holds at most ``months`` small structs.
    """
    by_month = measures.groupBy("taxi_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*MEASURES)))).alias("__m")
    )
    seq = F.sequence(F.lit(first), F.lit(first + months - 1))
    cols = [F.transform(seq, _month_value(name)).alias(name) for name in MEASURES]
    return by_month.select("taxi_id", *cols)


def panel_from_matrix(matrix: DataFrame, months: int = 12, first: int = 1) -> DataFrame:
    """The dense long panel (taxi, month, measures) from a feature matrix."""
    exploded = matrix.select("taxi_id", *MEASURES, F.posexplode(F.sequence(F.lit(first), F.lit(first + months - 1))).alias("__pos", "month"))
    return exploded.select(
        "taxi_id", F.col("month").cast("int"), *[F.element_at(F.col(m), F.col("__pos") + 1).alias(m) for m in MEASURES]
    )


def period_panel(
    df: DataFrame,
    freq: str = "month",
    periods: int | None = None,
    origin_year: int | None = None,
    entity: str = ENTITY,
    metric: str = METRIC,
    ts: str = START,
    miles: str | None = "trip_miles",
    seconds: str | None = "trip_seconds",
) -> DataFrame:
    """Dense (entity, period 1..``periods``) panel of the fourteen measures at any calendar frequency.

    Periods count from 1 January of ``origin_year``, by default the first year
    with rows, and go to the end of the last year with rows.
    """
    years = df.agg(F.min(F.year(ts)).alias("first"), F.max(F.year(ts)).alias("last")).first()
    origin = origin_year or years["first"] or 1970
    if periods is None:
        periods = periods_in(freq, origin, max(years["last"] or origin, origin))
    measures = monthly_measures(df, entity, metric, ts, period_number(ts, freq, origin), miles, seconds)
    return panel_from_matrix(feature_matrix(measures, periods), periods)


def period_labels(clean: DataFrame, year: int, freq: str = "week", entity: str = ENTITY, metric: str = METRIC, ts: str = START) -> DataFrame:
    """``Y_total`` and one ``Y_<n>`` for each period of ``year`` per taxi; ``clean`` holds that year's trips.

    Weeks run from Monday to Sunday and are cut at the year's ends.
    """
    number = period_number(ts, freq, year).cast("int")
    sums = clean.groupBy(F.col(entity).alias("taxi_id"), number.alias("__n")).agg(F.coalesce(F.sum(metric), F.lit(0.0)).alias("__sum"))
    by_taxi = sums.groupBy("taxi_id").agg(F.sum("__sum").alias("Y_total"), F.map_from_entries(F.collect_list(F.struct("__n", "__sum"))).alias("__m"))
    periods = range(1, periods_in(freq, year, year) + 1)
    return by_taxi.select("taxi_id", "Y_total", *[F.coalesce(F.col("__m")[n], F.lit(0.0)).alias(f"Y_{n}") for n in periods])


def wide_matrix(matrix: DataFrame, months: int = 12) -> DataFrame:
    """A feature matrix as a flat table with a column for each measure and month, such as ``count_1``."""
    return matrix.select("taxi_id", *[F.element_at(m, i).alias(f"{m}_{i}") for m in MEASURES for i in range(1, months + 1)])


def break_hours(panel: DataFrame) -> DataFrame:
    """Longest and floored-average gap between active hours per taxi and month."""
    return panel.select("taxi_id", "month", "max_break_hrs", "avg_break_hrs")


def revenue_labels(clean: DataFrame, months: int = 12, entity: str = ENTITY, metric: str = METRIC, ts: str = START) -> DataFrame:
    """``Y_total`` and ``Y_1..Y_<months>`` per taxi, from one aggregate."""
    m = F.month(F.col(ts))
    t = F.col(metric)
    return clean.groupBy(F.col(entity).alias("taxi_id")).agg(
        F.coalesce(F.sum(t), F.lit(0.0)).alias("Y_total"),
        *[F.coalesce(F.sum(F.when(m == i, t)), F.lit(0.0)).alias(f"Y_{i}") for i in range(1, months + 1)],
    )


def monthly_revenue(clean: DataFrame, entity: str = ENTITY, metric: str = METRIC, ts: str = START) -> DataFrame:
    """Trip count and revenue per taxi and active month."""
    return clean.groupBy(F.col(entity).alias("taxi_id"), F.month(F.col(ts)).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(F.col(metric)).alias("total_sum")
    )


def label_series(labels: DataFrame, offset: int = 0, months: int = 12) -> DataFrame:
    """Long (taxi, period, revenue) rows from a label table, periods shifted by ``offset``."""
    arr = F.array(*[F.col(f"Y_{i}") for i in range(1, months + 1)])
    return labels.select("taxi_id", F.posexplode(arr).alias("pos", "revenue")).select(
        "taxi_id", (F.col("pos") + 1 + offset).cast("int").alias("period"), "revenue"
    )


def multi_year_panel(labels_first: DataFrame, labels_second: DataFrame, months: int = 12) -> DataFrame:
    """Two years of monthly revenue, periods 1..2*months, for taxis labelled in both years."""
    both = labels_first.select("taxi_id").join(labels_second.select("taxi_id"), "taxi_id", "inner")
    first = label_series(labels_first.join(both, "taxi_id", "left_semi"), 0, months)
    second = label_series(labels_second.join(both, "taxi_id", "left_semi"), months, months)
    return first.unionByName(second)


def cohort_members(cohorts: DataFrame, cohort: str, exclude: str | None = "excluded") -> DataFrame:
    """Distinct taxi ids listed under ``cohort`` and, if given, not listed under ``exclude``."""
    members = cohorts.where(F.col("cohort") == cohort).select("taxi_id").distinct()
    if exclude is not None:
        members = members.join(cohorts.where(F.col("cohort") == exclude).select("taxi_id"), "taxi_id", "left_anti")
    return members


def cohort_filter(panel: DataFrame, cohorts: DataFrame, cohort: str = "test", exclude: str | None = "excluded") -> DataFrame:
    """Rows of ``panel`` whose taxi is in the cohort (semi join) and not excluded (anti join)."""
    keep = panel.join(cohorts.where(F.col("cohort") == cohort).select("taxi_id"), "taxi_id", "left_semi")
    if exclude is not None:
        keep = keep.join(cohorts.where(F.col("cohort") == exclude).select("taxi_id"), "taxi_id", "left_anti")
    return keep
