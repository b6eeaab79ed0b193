"""Numeric Column helpers: lenient parsing, finiteness, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(text: Column | str) -> Column:
    """Landed text to double: surrounding spaces removed; anything but a decimal number is NULL.

    ``NaN``, ``n.a.``, the empty string and NULL all become NULL; ``0`` stays 0.
    """
    t = F.trim(_c(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_number_text(text: Column | str) -> Column:
    """True when trimmed text is a decimal number, NULL for NULL input."""
    return F.trim(_c(text)).rlike(DECIMAL_PATTERN)


def is_finite(v: Column | str) -> Column:
    """True for a non-NULL number that is neither NaN nor an infinity."""
    x = _c(v)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def nan_to_null(v: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    x = _c(v)
    return F.when(~F.isnan(x), x)


def safe_ratio(a: Column | str, b: Column | str, default: float | None = None) -> Column:
    """a / b; ``default`` (NULL unless given) where b is 0 or NULL."""
    num, den = _c(a), _c(b)
    ratio = F.try_divide(num, den)
    if default is None:
        return ratio
    return F.when(den == 0, F.lit(default)).otherwise(ratio)


def all_present_sum(v: Column | str) -> Column:
    """Aggregate sum that is NULL as soon as one input is NULL (array-style sum)."""
    x = _c(v)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))
