"""Shared plumbing of the jobs that read a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.fares import FareRule, load_rules
from fleetcast import storage
from fleetcast.plans.cleaning_job import run_cleaning
from fleetcast.operators.features import feature_matrix, monthly_measures, revenue_labels
from fleetcast.schema import CLEAN_COLUMNS, TRIP_COLUMNS
from fleetcast.sources.trip_store import load_range, read_table

REPORT_DIGITS = 6


def rounded(df: DataFrame, digits: int = REPORT_DIGITS) -> DataFrame:
    """Round computed double columns (and arrays of doubles) of a report to ``digits`` places.

    Sums and means computed in a different order differ in their last bits;
    reports are rounded so that re-runs and other engines agree.  Stored trip
    columns are passed through unchanged.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in TRIP_COLUMNS:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.round(F.col(f.name), digits).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.DoubleType):
            cols.append(F.transform(F.col(f.name), lambda x: F.round(x, digits)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the input tables in one folder of Parquet files."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._clean: dict[int, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def trip_log(self) -> DataFrame:
        return self.read("trip_log")

    def input_paths(self) -> list[str]:
        """Files whose contents determine the trip-derived tables (for caching models)."""
        return [f"{self.dir}/trip_log.parquet", f"{self.dir}/fare_rules.parquet"]


    def rules(self) -> list[FareRule]:
        return load_rules(self.read("fare_rules"))

    def clean_year(self, year: int) -> DataFrame:
        """Cleaned trips starting in ``year``; cleaning is per year, so only that year is read.

        The cleaning job runs once per year and object, writing its staged and
        clean tables below the checkpoint directory; later uses read them back.
        """
        if year not in self._clean:
            trips = load_range(self.trip_log, year=year)
            out = run_cleaning(trips, self.rules(), storage.scratch_dir(self.spark, f"clean-{year}"), reports=False)
            self._clean[year] = out.clean.select(*CLEAN_COLUMNS)
        return self._clean[year]

    def measures(self, year: int) -> DataFrame:
        return monthly_measures(self.clean_year(year))

    def matrix(self, year: int) -> DataFrame:
        return feature_matrix(self.measures(year))

    def labels(self, year: int) -> DataFrame:
        return revenue_labels(self.clean_year(year))


class StoreTables(Tables):
    """Input tables whose trips come from a trip store folder instead of ``trip_log``."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_path: str):
        super().__init__(spark, tables_dir)
        self.store_path = store_path

    @property
    def trip_log(self) -> DataFrame:
        return self.spark.read.parquet(self.store_path).select(*TRIP_COLUMNS)

    def input_paths(self) -> list[str]:
        return [self.store_path, f"{self.dir}/fare_rules.parquet"]
