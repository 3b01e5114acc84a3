"""Trip cleaning: duplicates, thresholds, nulls, fare-model and log-IQR outliers.

Every step is a predicate or an aggregate over the whole table; no step
depends on row positions.  Cleaning is done per calendar year of the trip
start, so fences are fitted on one year at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import durations
from fleetcast.functions.fares import FareRule, Tariff, any_rule_flag, with_fare_model
from fleetcast.schema import CLEAN_COLUMNS, START, TRIP_COLUMNS

# Names and order of the dropping steps of the cleaning job.
STEPS = [
    "duplicates",
    "total_at_most_0.1",
    "miles_at_least_1000",
    "extras_at_least_100",
    "null_seconds",
    "null_total",
    "both_flags",
]


def with_year(df: DataFrame, ts: str = START) -> DataFrame:
    """Add the calendar ``year`` of the trip start."""
    return df.withColumn("year", F.year(F.col(ts)).cast("int"))


def drop_all_duplicates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep only rows that occur exactly once on ``cols`` (default: the 16 trip columns).

    A row repeated two or more times leaves no copy; nulls compare equal.
    Grouping on the row itself lets map-side partial aggregation collapse
    copies before the shuffle, so a trip repeated millions of times costs one
    row per map task.  Columns outside ``cols`` are carried with ``any_value``,
    which is exact because kept groups hold a single row.
    """
    cols = list(cols or TRIP_COLUMNS)
    others = [c for c in df.columns if c not in cols]
    aggs = [F.count(F.lit(1)).alias("__copies")] + [F.any_value(c).alias(c) for c in others]
    return df.groupBy(*cols).agg(*aggs).where(F.col("__copies") == 1).select(*df.columns)


def threshold_hit(column: str, threshold: float, larger: bool = True) -> Column:
    """True when ``column >= threshold`` (or ``<=`` when not ``larger``); never null."""
    c = F.col(column)
    pred = c >= F.lit(threshold) if larger else c <= F.lit(threshold)
    return F.coalesce(pred, F.lit(False))


def drop_at_threshold(df: DataFrame, column: str, threshold: float, larger: bool = True) -> DataFrame:
    """Drop rows at or beyond ``threshold``; rows with a null value stay."""
    return df.where(~threshold_hit(column, threshold, larger))


def drop_zero_or_null(df: DataFrame, column: str = "trip_total") -> DataFrame:
    """Drop rows whose ``column`` is 0 or null."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != 0))


def fare_rule_flags(df: DataFrame, rules: list[FareRule], tariff: Tariff = Tariff()) -> DataFrame:
    """Add the four fare-model columns and ``Model_outliers``."""
    return with_fare_model(df, tariff).withColumn("Model_outliers", any_rule_flag(rules))


def fare_rule_report(df: DataFrame, rules: list[FareRule], tariff: Tariff = Tariff()) -> DataFrame:
    """Hits, row count and hit share of each fare rule, in one pass over ``df``."""
    modelled = with_fare_model(df, tariff)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(rule.holds()).alias(f"hits_{i}") for i, rule in enumerate(rules)
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(rule.measure).alias("measure"),
                F.col(f"hits_{i}").cast("bigint").alias("hits"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return (
        modelled.agg(*aggs)
        .select(F.col("rows").cast("bigint").alias("rows"), F.explode(entries).alias("r"))
        .select(
            "r.rule_id",
            "r.measure",
            "r.hits",
            "rows",
            F.coalesce(F.try_divide(F.col("r.hits").cast("double"), F.col("rows").cast("double")), F.lit(0.0)).alias(
                "share"
            ),
        )
    )


def with_duration_bucket(df: DataFrame, seconds: str = "trip_seconds") -> DataFrame:
    """Add ``bucket_start_s`` and ``bucket_end_s`` (null without a bucket)."""
    start = durations.bucket_start(seconds)
    return df.withColumn("bucket_start_s", start).withColumn("bucket_end_s", durations.bucket_end(F.col("bucket_start_s")))


def duration_bucket_counts(df: DataFrame) -> DataFrame:
    """Row count of each non-empty duration bucket."""
    return (
        with_duration_bucket(df)
        .where(F.col("bucket_start_s").isNotNull())
        .groupBy("bucket_start_s", "bucket_end_s")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _fit_row(metric: str) -> Column:
    return F.col("bucket_start_s").isNotNull() & F.col(metric).isNotNull() & (F.col(metric) > 0)


def fit_log_iqr_fences(
    df: DataFrame, by: list[str] | None = None, metric: str = "trip_total", k: float = 1.5, approx_accuracy: int | None = None
) -> DataFrame:
    """Fit log-scale interquartile fences per ``by`` group and duration bucket.

    ``df`` must carry ``bucket_start_s``/``bucket_end_s``.  Quartiles of
    ``ln(metric)`` are exact and linearly interpolated (``percentile``); the
    aggregate keeps one counter per distinct value of a group, so cent-valued
    totals keep the state small even for a hot bucket.  With
    ``approx_accuracy`` the quartiles come from ``percentile_approx`` instead,
    for continuous metrics.  Returns one row per group with ``fit_rows``,
    ``q1``, ``q3``, ``lower_log`` and ``upper_log``.
    """
    by = list(by or [])
    logv = F.ln(F.col(metric))
    if approx_accuracy:
        q = F.percentile_approx(logv, [0.25, 0.75], approx_accuracy)
    else:
        q = F.percentile(logv, F.array(F.lit(0.25), F.lit(0.75)))
    fences = (
        df.where(_fit_row(metric))
        .groupBy(*by, "bucket_start_s", "bucket_end_s")
        .agg(F.count(F.lit(1)).alias("fit_rows"), q.alias("__q"))
        .withColumn("q1", F.col("__q")[0].cast("double"))
        .withColumn("q3", F.col("__q")[1].cast("double"))
        .drop("__q")
    )
    iqr = F.col("q3") - F.col("q1")
    return fences.withColumn("lower_log", F.col("q1") - F.lit(k) * iqr).withColumn("upper_log", F.col("q3") + F.lit(k) * iqr)


def flag_log_iqr(df: DataFrame, fences: DataFrame, by: list[str] | None = None, metric: str = "trip_total") -> DataFrame:
    """Add ``IQR_outlier``: 1 when a fit row's log metric is strictly outside its fences.

    The fences table has one row per group and bucket.  Pass it read back from
    storage: its size is then known when the join is planned, so it is
    broadcast and the trip table is not shuffled.
    """
    by = list(by or [])
    keys = by + ["bucket_start_s"]
    f = fences.select(*keys, F.col("lower_log").alias("__lo"), F.col("upper_log").alias("__hi"))
    logv = F.ln(F.col(metric))
    outside = _fit_row(metric) & ((logv < F.col("__lo")) | (logv > F.col("__hi")))
    return (
        df.join(f, on=keys, how="left")
        .withColumn("IQR_outlier", F.when(F.coalesce(outside, F.lit(False)), 1).otherwise(0).cast("int"))
        .drop("__lo", "__hi")
    )


def drop_flagged(df: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Drop a row only when every listed flag is 1."""
    flags = flags or ["Model_outliers", "IQR_outlier"]
    all_set = F.lit(True)
    for f in flags:
        all_set = all_set & F.col(f).eqNullSafe(1)
    return df.where(~all_set)


def first_failed_step(total_floor: float = 0.1, miles_cap: float = 1000.0, extras_cap: float = 100.0) -> Column:
    """Number (2-6) of the first row-level cleaning step a deduplicated row fails; null if none."""
    return (
        F.when(threshold_hit("trip_total", total_floor, larger=False), 2)
        .when(threshold_hit("trip_miles", miles_cap), 3)
        .when(threshold_hit("extras", extras_cap), 4)
        .when(F.col("trip_seconds").isNull(), 5)
        .when(F.col("trip_total").isNull(), 6)
        .cast("int")
    )


@dataclass
class CleaningFrames:
    """The frames of one cleaning run (all lazy unless read back from storage)."""

    staged: DataFrame  # deduplicated rows with year, drop_step, fare columns and bucket
    fences: DataFrame  # per year and bucket
    flagged: DataFrame  # rows entering the final step, with both flags
    clean: DataFrame  # surviving rows, clean columns plus year


def stage_trips(trips: DataFrame, rules: list[FareRule], tariff: Tariff = Tariff()) -> DataFrame:
    """Deduplicate and tag each row with its first failed row-level step (null = passes).

    Fare-model columns, the rule flag and the duration bucket are added here
    so that later steps only filter, aggregate and join.
    """
    deduped = with_year(drop_all_duplicates(trips.select(*TRIP_COLUMNS)))
    tagged = deduped.withColumn("drop_step", first_failed_step())
    return with_duration_bucket(fare_rule_flags(tagged, rules, tariff))


def clean_from_staged(staged: DataFrame, k: float = 1.5, approx_accuracy: int | None = None) -> CleaningFrames:
    """Fit fences per year on passing rows, flag them and drop rows with both flags."""
    passing = staged.where(F.col("drop_step").isNull())
    fences = fit_log_iqr_fences(passing, by=["year"], k=k, approx_accuracy=approx_accuracy)
    flagged = flag_log_iqr(passing, fences, by=["year"])
    clean = drop_flagged(flagged).select(*CLEAN_COLUMNS, "year")
    return CleaningFrames(staged, fences, flagged, clean)


def clean_trips(
    trips: DataFrame, rules: list[FareRule], tariff: Tariff = Tariff(), k: float = 1.5
) -> CleaningFrames:
    """The whole cleaning chain as lazy frames (see :func:`stage_trips`)."""
    return clean_from_staged(stage_trips(trips, rules, tariff), k=k)


def fence_report(flagged: DataFrame, fences: DataFrame) -> DataFrame:
    """Per year and non-empty bucket: rows, fences in money, mean fares, share flagged."""
    stats = (
        flagged.where(F.col("bucket_start_s").isNotNull())
        .groupBy("year", "bucket_start_s", "bucket_end_s")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare").alias("avg_fare"),
            F.avg("model_fare").alias("avg_model_fare"),
            F.sum("IQR_outlier").alias("__out"),
        )
    )
    f = fences.select("year", "bucket_start_s", F.exp("lower_log").alias("lower"), F.exp("upper_log").alias("upper"))
    return stats.join(f, ["year", "bucket_start_s"], "left").select(
        "year",
        "bucket_start_s",
        "bucket_end_s",
        F.col("trips").cast("bigint"),
        "lower",
        "upper",
        "avg_fare",
        "avg_model_fare",
        (F.col("__out") / F.col("trips")).cast("double").alias("outside_share"),
    )


def cleaning_audit(trips: DataFrame, staged: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows before and after each dropping step, per year.

    Three small aggregates (raw rows, staged rows by failed step, rows with
    both flags) give every count; the steps are then laid out with array
    expressions, so nothing is collected.
    """
    raw = with_year(trips.select(START)).groupBy("year").agg(F.count(F.lit(1)).alias("n_raw"))
    staged_counts = staged.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_dedup"),
        *[F.count_if(F.col("drop_step") == s).alias(f"n{s}") for s in range(2, 7)],
    )
    both = flagged.groupBy("year").agg(
        F.count_if((F.col("Model_outliers") == 1) & (F.col("IQR_outlier") == 1)).alias("n7")
    )
    counts = raw.join(staged_counts, "year", "left").join(both, "year", "left").na.fill(0)
    after = [F.col("n_dedup")]
    for s in range(2, 8):
        after.append(after[-1] - F.col(f"n{s}"))
    before = [F.col("n_raw")] + after[:-1]
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step_no"),
                F.lit(STEPS[i]).alias("step"),
                before[i].cast("bigint").alias("rows_before"),
                after[i].cast("bigint").alias("rows_after"),
            )
            for i in range(7)
        ]
    )
    out = counts.select("year", F.explode(entries).alias("s")).select("year", "s.*")
    return out.withColumn(
        "dropped_share",
        F.when(
            F.col("rows_before") > 0, F.lit(1.0) - F.col("rows_after").cast("double") / F.col("rows_before").cast("double")
        ).otherwise(F.lit(0.0)),
    )
