"""fleetcast: trip-record cleaning, per-vehicle revenue features and revenue
forecasting as Spark DataFrame jobs.

The package is organised by what each piece does:

* ``fleetcast.functions``  column expressions (distances, fare model, calendar,
  duration buckets, text parsing) that stay inside whole-stage codegen;
* ``fleetcast.operators``  DataFrame -> DataFrame transformations (cleaning,
  monthly panels, profiles, trend lines, approximate statistics);
* ``fleetcast.sources``    the typed trip store, raw CSV exports and the taxi
  id mapping;
* ``fleetcast.plans``      whole jobs: the cleaning job, feature and label
  tables, model tuning and comparison, rolling backtests, the workflow;
* ``fleetcast.streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
