"""Tariff model fare and the rule-based fare outlier flag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.geo import trip_distance_miles


@dataclass(frozen=True)
class Tariff:
    """Metered tariff: flag fall, per mile, per 36 seconds, and a flat surcharge."""

    base: float = 3.25
    per_mile: float = 2.25
    per_36_seconds: float = 0.25
    surcharge: float = 3.5


def model_fare(miles: Column, model_miles: Column, seconds: Column, tariff: Tariff = Tariff()) -> Column:
    """Fare the tariff would charge; uses the longer of metered and straight-line miles.

    ``greatest`` skips a null metered distance; a null duration gives null.
    """
    return (
        F.lit(tariff.base)
        + F.lit(tariff.per_mile) * F.greatest(miles, model_miles)
        + F.lit(tariff.per_36_seconds) * seconds / F.lit(36.0)
        + F.lit(tariff.surcharge)
    )


def with_fare_model(df: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Add ``model_miles``, ``model_fare``, ``abs_fare_diff`` and ``abs_pct_diff``."""
    return (
        df.withColumn("model_miles", trip_distance_miles())
        .withColumn(
            "model_fare",
            model_fare(F.col("trip_miles"), F.col("model_miles"), F.col("trip_seconds"), tariff),
        )
        .withColumn("abs_fare_diff", F.abs(F.col("fare") - F.col("model_fare")))
        .withColumn("abs_pct_diff", F.try_divide(F.col("abs_fare_diff"), F.abs(F.col("model_fare"))))
    )


@dataclass(frozen=True)
class FareRule:
    """Flag a trip when ``trip_total <= total_at_most`` and ``measure >= at_least``."""

    rule_id: int
    total_at_most: float
    measure: str
    at_least: float

    def holds(self) -> Column:
        """The rule as a predicate that is false, never null, on missing values."""
        pred = (F.col("trip_total") <= F.lit(float(self.total_at_most))) & (
            F.col(self.measure) >= F.lit(float(self.at_least))
        )
        return F.coalesce(pred, F.lit(False))


def load_rules(rules: DataFrame) -> list[FareRule]:
    """Read a fare rules table (rule_id, total_at_most, measure, at_least).

    The table is configuration.  Its rules become one column expression, so the
    trip table is never joined to them; a measure can be any column of the
    frame that the rules are applied to.
    """
    rows = rules.select("rule_id", "total_at_most", "measure", "at_least").collect()
    return [FareRule(int(r.rule_id), float(r.total_at_most), r.measure, float(r.at_least)) for r in sorted(rows, key=lambda r: r.rule_id)]


def any_rule_flag(rules: list[FareRule]) -> Column:
    """1 when any rule holds, else 0."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule.holds()
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
