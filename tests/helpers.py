"""Helpers for comparing Spark results with DuckDB SQL definitions."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "io_flows", "observations", "ensemble", "ensemble_calendar", "fx_quotes",
    "country_codes", "alt_observations", "industry_crosswalk", "capital_labelled", "policy_rate",
    "regional_fixed_assets", "capital_totals", "household_income_wide",
)


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    """Multiset equality with float tolerance; raises AssertionError with a diff."""
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (g, w)
            elif isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
                assert len(a) == len(b), (g, w)
                for x, y in zip(a, b):
                    if isinstance(x, float) and isinstance(y, float):
                        assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (g, w)
                    else:
                        assert x == y, (g, w)
            else:
                assert a == b, (g, w)


def matches_sql(df, data_dir: str, sql: str, **tol):
    same_rows(rows_of(df), duck(data_dir, sql), **tol)
