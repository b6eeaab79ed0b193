"""Identifier rules for landed tables and columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from calibra.codes import PYTHON_KEYWORDS, RESERVED_COLUMNS


def clean_column_name(name: str) -> str:
    """Prefix ``_`` to a column named like a SQL reserved word, in any case."""
    return "_" + name if name.upper() in RESERVED_COLUMNS else name


def clean_table_name(name: str) -> str:
    """Anything but letters of any script, digits and ``_`` to ``_``, ``_`` before a leading
    digit, ``_`` after a Python keyword."""
    out = "".join(c if c == "_" or c.isalpha() or c.isdecimal() else "_" for c in name)
    if out[:1].isdecimal():
        out = "_" + out
    if out in PYTHON_KEYWORDS:
        out = out + "_"
    return out


def clean_table_name_col(name: Column | str) -> Column:
    """Column form of :func:`clean_table_name`, evaluated on executors."""
    c = F.col(name) if isinstance(name, str) else name
    step1 = F.regexp_replace(c, r"[^\p{L}\p{Nd}_]", "_")
    step2 = F.when(step1.rlike(r"^\p{Nd}"), F.concat(F.lit("_"), step1)).otherwise(step1)
    return F.when(step2.isin(*PYTHON_KEYWORDS), F.concat(step2, F.lit("_"))).otherwise(step2)


def clean_column_name_col(name: Column | str) -> Column:
    """Column form of :func:`clean_column_name`."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(F.upper(c).isin(*RESERVED_COLUMNS), F.concat(F.lit("_"), c)).otherwise(c)
