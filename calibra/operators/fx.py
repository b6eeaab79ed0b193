"""Exchange rates from quotes against the euro, and the policy-rate series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.functions.periods import calendar
from calibra.sources.dimensions import Member


def cross_rates(fx: DataFrame, members: Sequence[Member], freq: str, lo: str, hi: str,
                base: str = "EUR", target: str = "USD") -> DataFrame:
    """Units of ``target`` per unit of each member's currency, per period.

    From ``AVG`` quotes in currency per ``base``: rate = target quote / local
    quote, the base currency's own quote being 1. A missing, NULL or zero
    quote gives NULL; every member and period of the range has a row.
    """
    spark = fx.sparkSession
    cal = calendar(spark, freq, lo, hi).select("period")
    geos = F.array(*[F.struct(F.lit(m.geo).alias("geo"), F.lit(m.currency).alias("currency"))
                     for m in members])
    grid = cal.select("period", F.explode(geos).alias("_m")).select(
        "_m.geo", "_m.currency", "period")
    quotes = fx.where((F.col("FREQ") == freq) & (F.col("statinfo") == "AVG")).select(
        "currency", F.col("TIME_PERIOD").alias("period"),
        F.when(F.col("OBS_VALUE") != 0, F.col("OBS_VALUE")).alias("quote"),
    )
    tq = quotes.where(F.col("currency") == target).select(
        "period", F.col("quote").alias("_target"))
    j = grid.join(quotes, ["currency", "period"], "left").join(tq, "period", "left")
    local = F.when(F.col("currency") == base, F.lit(1.0)).otherwise(F.col("quote"))
    tgt = F.lit(1.0) if target == base else F.col("_target")
    return j.select("geo", "currency", "period", F.try_divide(tgt, local).alias("usd_per_lcu"))


def dated_series(rates: DataFrame, shift_days: int = -1, divisor: float = 100.0,
                 lo: str = "2005-03-31", hi: str = "2024-12-31") -> DataFrame:
    """Shift each reading's date, keep those inside [lo, hi], divide the value (percent to fraction).

    The default one-day shift assigns a rate dated on a quarter's first day
    to the previous quarter.
    """
    d = F.date_add(F.col("date"), shift_days)
    return rates.select(d.alias("date"), (F.col("rate_pct") / divisor).alias("rate")).where(
        F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    )
