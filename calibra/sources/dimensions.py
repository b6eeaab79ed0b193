"""Small dimension tables read as bounded code lists.

Code lists steer filters (``isin``) so that predicates reach the Parquet scan
instead of becoming joins; each list is checked against a size bound first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MAX_CODES = 10_000


def bounded_rows(df: DataFrame, max_rows: int = MAX_CODES) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"dimension table has more than {max_rows} rows; refusing to inline it")
    return rows


@dataclass(frozen=True)
class Member:
    geo: str
    geo_eurostat: str
    currency: str
    ordinal: int


def members(country_codes: DataFrame) -> list[Member]:
    """Member countries in axis order (by ``ordinal``)."""
    rows = bounded_rows(country_codes.select("geo", "geo_eurostat", "currency", "ordinal"))
    return sorted((Member(r.geo, r.geo_eurostat, r.currency, r.ordinal) for r in rows),
                  key=lambda m: m.ordinal)


def member_codes(country_codes: DataFrame) -> list[str]:
    return [m.geo for m in members(country_codes)]
