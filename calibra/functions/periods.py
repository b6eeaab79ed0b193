"""Period labels, period indexes, calendars and day numbers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Day number of 1970-01-01 in the proleptic-ordinal-plus-366 convention.
DATENUM_EPOCH = 719529


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_of(period: Column | str) -> Column:
    """Year from the first four characters of a ``YYYY`` or ``YYYY-Qn`` label."""
    return F.substring(_c(period), 1, 4).try_cast("int")


def quarter_of(period: Column | str) -> Column:
    """Quarter n of a ``YYYY-Qn`` label; NULL for any other label."""
    q = F.regexp_extract(_c(period), r"^[0-9]{4}-Q([1-4])$", 1)
    return F.when(q != "", q.cast("int"))


def quarter_index(period: Column | str) -> Column:
    """4 x year + quarter - 1 for a ``YYYY-Qn`` label."""
    return year_of(period) * 4 + quarter_of(period) - 1


def period_index(period: Column | str, freq: Column | str) -> Column:
    """Sortable period index: the year for annual rows, 4 x year + quarter - 1 for quarterly."""
    f = _c(freq)
    return F.when(f == "A", year_of(period)).when(f == "Q", quarter_index(period))


def quarter_label(index: Column | str) -> Column:
    """``YYYY-Qn`` label of a quarter index."""
    i = _c(index)
    return F.format_string("%d-Q%d", F.floor(i / 4).cast("int"), (i % 4 + 1).cast("int"))


def period_label(index: Column | str, freq: str) -> Column:
    """Label of a period index for frequency ``A`` or ``Q``."""
    i = _c(index)
    return i.cast("string") if freq == "A" else quarter_label(i)


def parse_period_bound(label: str, freq: str) -> int:
    """Index of a literal period label (``2010`` or ``2010-Q1``)."""
    if freq == "A":
        return int(label[:4])
    year, q = label.split("-Q")
    return int(year) * 4 + int(q) - 1


def calendar(spark: SparkSession, freq: str, lo: str, hi: str) -> DataFrame:
    """Periods of an inclusive range with their index and period-end date.

    Columns: ``period`` (label), ``period_idx`` and ``period_end`` (date).
    """
    a, b = parse_period_bound(lo, freq), parse_period_bound(hi, freq)
    idx = spark.range(a, b + 1).select(F.col("id").cast("int").alias("period_idx"))
    if freq == "A":
        end = F.make_date(F.col("period_idx"), F.lit(12), F.lit(31))
    else:
        y = F.floor(F.col("period_idx") / 4).cast("int")
        m = ((F.col("period_idx") % 4) + 1) * 3
        end = F.last_day(F.make_date(y, m.cast("int"), F.lit(1)))
    return idx.select(
        period_label("period_idx", freq).alias("period"), "period_idx", end.alias("period_end")
    )


def to_datenum(date: Column | str) -> Column:
    """Date to day number (proleptic Gregorian ordinal + 366)."""
    return F.unix_date(_c(date)) + DATENUM_EPOCH


def from_datenum(n: Column | str) -> Column:
    """Day number (proleptic Gregorian ordinal + 366) to date."""
    return F.date_from_unix_date((_c(n) - DATENUM_EPOCH).cast("int"))


def date_quarter_label(date: Column | str) -> Column:
    """``YYYY Qn`` label of the quarter a date falls in."""
    d = _c(date)
    return F.format_string("%d Q%d", F.year(d), F.quarter(d))


def shift_quarter(year: int, quarter: int, steps: Column | str) -> Column:
    """``YYYY Qn`` label of the quarter ``steps`` quarters after a start (before it if negative)."""
    i = F.lit(4 * year + quarter - 1) + _c(steps)
    return F.format_string("%d Q%d", F.floor(i / 4).cast("int"), (F.pmod(i, F.lit(4)) + 1).cast("int"))
