"""Code lists and calendars that tell which country and period a bundle's values belong to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.codes import BALANCE_SHEET_QUARTERS, CALIBRATION_YEARS, ESTIMATION_QUARTERS
from calibra.functions.periods import calendar, parse_period_bound, to_datenum
from calibra.sources.tables import load

#: Calendar axis, frequency and window of each bundle.
CALENDARS = {
    "annual": ("years_num", "A", tuple(map(str, CALIBRATION_YEARS))),
    "quarterly": ("quarters_num", "Q", BALANCE_SHEET_QUARTERS),
    "estimation": ("quarters_est_num", "Q", ESTIMATION_QUARTERS),
}
CODE_LISTS = {"geos": "geo", "geos_2": "geo_eurostat", "currencies": "currency"}


def bundle_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bundle, axis and position (from 0), with its label.

    The three code lists run in parallel in the members' order, so a shared currency
    repeats. Calendar rows also carry the day number of the period's last day.
    """
    rows = F.struct("ordinal", *CODE_LISTS.values())
    ordered = load(spark, data_dir, "country_codes").agg(F.array_sort(F.collect_list(rows)).alias("rows"))
    lists = ordered.select(F.posexplode("rows").alias("position", "row")).select(
        F.explode(F.array(*map(F.lit, CALENDARS))).alias("bundle"), "position", "row"
    ).select("bundle", "position", F.explode(F.array(*(
        F.struct(F.lit(axis).alias("axis"), F.col(f"row.{column}").alias("label")) for axis, column in CODE_LISTS.items()
    ))).alias("cell")).select("bundle", "cell.axis", "position", "cell.label", F.lit(None).cast("double").alias("day_number"))
    calendars = [
        calendar(spark, freq, lo, hi).select(
            F.lit(bundle).alias("bundle"), F.lit(axis).alias("axis"),
            (F.col("period_idx") - parse_period_bound(lo, freq)).alias("position"),
            F.col("period").alias("label"), to_datenum("period_end").cast("double").alias("day_number"),
        )
        for bundle, (axis, freq, (lo, hi)) in CALENDARS.items()
    ]
    return reduce(DataFrame.unionByName, calendars, lists)
