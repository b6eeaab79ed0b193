"""calibra: Spark jobs that turn landed statistical tables into model calibration data.

The library covers three stages of a trade-policy study:

* ingest: land SDMX observation tables under snapshots, type and rename them,
  merge revisions into one current value per cell;
* calibration data: aggregate inter-country input-output flows, select
  national-accounts series, repair gaps, harmonise industry codes, derive
  exchange rates and deflators, and assemble annual, quarterly and estimation
  bundles;
* scenario analysis: clean Monte Carlo ensembles of a policy model and compare
  scenarios with the baseline (bands, cumulative effects, inflation
  decompositions).

Operators are functions from DataFrames to DataFrames (``calibra.operators``);
jobs in ``calibra.plans`` load tables from a folder and compose operators.
"""

__all__ = ["codes", "functions", "operators", "plans", "sources", "streaming"]
