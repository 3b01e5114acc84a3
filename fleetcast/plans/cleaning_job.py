"""The cleaning job: stored trips in, clean trips, fence report and audit out.

The job writes four tables below its output folder:

* ``staged``         deduplicated trips tagged with their first failed step,
                     partitioned by year.  Writing it once means the
                     duplicate-removal shuffle runs once, later reads prune to
                     the columns they need, and a lost executor costs a
                     re-read rather than a recomputation;
* ``clean_trips``    surviving trips, partitioned by year;
* ``fence_report``   per year and duration bucket;
* ``cleaning_audit`` rows before and after each dropping step, per year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.functions.fares import FareRule, Tariff
from fleetcast.operators import cleaning
from fleetcast.schema import CLEAN_COLUMNS


@dataclass
class CleaningOutputs:
    clean: DataFrame
    fence_report: DataFrame
    audit: DataFrame
    fences: DataFrame


def run_cleaning(
    trips: DataFrame,
    rules: list[FareRule],
    out_dir: str,
    tariff: Tariff = Tariff(),
    k: float = 1.5,
    reports: bool = True,
) -> CleaningOutputs:
    """Clean ``trips`` year by year and write the job's tables below ``out_dir``.

    With ``reports=False`` the fence report and the audit are left as lazy frames.
    """
    staged = storage.save_and_read(cleaning.stage_trips(trips, rules, tariff), out_dir, "staged", ["year"])
    passing = staged.where(F.col("drop_step").isNull())
    # Read back, the small fence table has a known size: Spark broadcasts it and leaves the trips where they are.
    fences = storage.save_and_read(cleaning.fit_log_iqr_fences(passing, by=["year"], k=k), out_dir, "fences")
    flagged = cleaning.flag_log_iqr(passing, fences, by=["year"])
    clean = storage.save_and_read(
        cleaning.drop_flagged(flagged).select(*CLEAN_COLUMNS, "year"), out_dir, "clean_trips", ["year"]
    )
    report = cleaning.fence_report(flagged, fences)
    audit = cleaning.cleaning_audit(trips, staged, flagged)
    if reports:
        report = storage.save_and_read(report, out_dir, "fence_report")
        audit = storage.save_and_read(audit, out_dir, "cleaning_audit")
    return CleaningOutputs(clean, report, audit, fences)
