"""Series with sources of their own for single countries, against SQL definitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from calibra.plans import national


def test_countries_with_gaps_switch_to_the_labour_force_survey(spark, sf001):
    panel = national.employment_panel(spark, sf001).where("source = 'alternative'")
    cells = national.current_everywhere(spark, sf001).where(
        "dataset = 'ALFS_EMP_EES' AND SEX = '_T' AND TIME_PERIOD BETWEEN '2010' AND '2022' AND v > 0")
    observed = cells.select(F.col("REF_AREA").alias("geo"), F.col("ACTIVITY").alias("section"),
                            F.col("TIME_PERIOD").cast("int").alias("year"), "v")
    pairs = panel.join(observed, ["geo", "section", "year"]).collect()
    assert len(pairs) > 1000 and all(r.employees == round(1000 * r.v) for r in pairs)
