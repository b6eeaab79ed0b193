"""Aggregates of inter-country input-output flows.

Flows are weighted edges (c_orig, ind_ava) -> (c_dest, ind_use) per year. Rows
with origin ``DOM`` carry value added and taxes. Every aggregate filters on
stored columns first (pushed to the scan), then sums per calibration year with
Spark's partial/final hash aggregation, which also absorbs the hot pooled
rest-of-world key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.codes import (
    CALIBRATION_YEARS,
    DOMESTIC,
    FINAL_TAXES,
    FINAL_USES,
    INDUSTRIES,
    REST_OF_WORLD,
    VALUE_ADDED,
)


def _year_strings(years: tuple[int, int]) -> list[str]:
    return [str(y) for y in range(years[0], years[1] + 1)]


def calibration_window(flows: DataFrame, years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Rows of the inclusive year window, with an integer ``year`` column."""
    return flows.where(F.col("TIME_PERIOD").isin(_year_strings(years))).withColumn(
        "year", F.col("TIME_PERIOD").cast("int")
    )


def bucket_others(col: str, members: Sequence[str], other: str = REST_OF_WORLD) -> Column:
    """Members keep their code; every other code becomes ``other``."""
    return F.when(F.col(col).isin(list(members)), F.col(col)).otherwise(F.lit(other))


def _code_map(mapping: dict[str, str]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def io_intermediate(flows: DataFrame, members: Sequence[str],
                    years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Intermediate consumption by origin (non-members pooled as ROW), member
    destination, supplying and using industry, per year."""
    ind = list(INDUSTRIES)
    rows = calibration_window(flows, years).where(
        F.col("c_orig").isNotNull() & (F.col("c_orig") != DOMESTIC)
        & F.col("c_dest").isin(list(members))
        & F.col("ind_ava").isin(ind) & F.col("ind_use").isin(ind)
    )
    return rows.groupBy(
        "year",
        bucket_others("c_orig", members).alias("origin"),
        F.col("c_dest").alias("destination"),
        "ind_ava",
        "ind_use",
    ).agg(F.sum("OBS_VALUE").alias("interm_consumption"))


def io_final_demand(flows: DataFrame, members: Sequence[str],
                    years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Final demand (government, household, fixed capital, inventories) by
    origin (ROW pooled), member destination and supplying industry."""
    rows = calibration_window(flows, years).where(
        F.col("c_orig").isNotNull() & (F.col("c_orig") != DOMESTIC)
        & F.col("c_dest").isin(list(members))
        & F.col("ind_ava").isin(list(INDUSTRIES))
        & F.col("ind_use").isin(list(FINAL_USES))
    )
    return rows.groupBy(
        "year",
        _code_map(FINAL_USES)[F.col("ind_use")].alias("variable"),
        bucket_others("c_orig", members).alias("origin"),
        F.col("c_dest").alias("destination"),
        "ind_ava",
    ).agg(F.sum("OBS_VALUE").alias("value"))


def io_exports(flows: DataFrame, members: Sequence[str],
               years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Exports of each member to non-members by supplying industry, over all uses."""
    m = list(members)
    rows = calibration_window(flows, years).where(
        F.col("c_orig").isin(m) & ~F.col("c_dest").isin(m) & F.col("ind_ava").isin(list(INDUSTRIES))
    )
    return rows.groupBy("year", F.col("c_orig").alias("origin"), "ind_ava").agg(
        F.sum("OBS_VALUE").alias("exports")
    )


def io_imports(flows: DataFrame, members: Sequence[str],
               years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Imports of each member from non-members (other than DOM) by supplying industry."""
    m = list(members)
    rows = calibration_window(flows, years).where(
        F.col("c_dest").isin(m) & F.col("c_orig").isNotNull()
        & ~F.col("c_orig").isin(m + [DOMESTIC]) & F.col("ind_ava").isin(list(INDUSTRIES))
    )
    return rows.groupBy("year", F.col("c_dest").alias("destination"), "ind_ava").agg(
        F.sum("OBS_VALUE").alias("imports")
    )


def io_value_added(flows: DataFrame, members: Sequence[str],
                   years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Value added and production taxes by member and using industry (DOM rows)."""
    rows = calibration_window(flows, years).where(
        (F.col("c_orig") == DOMESTIC) & F.col("c_dest").isin(list(members))
        & F.col("ind_use").isin(list(INDUSTRIES)) & F.col("ind_ava").isin(list(VALUE_ADDED))
    )
    return rows.groupBy(
        "year",
        _code_map(VALUE_ADDED)[F.col("ind_ava")].alias("variable"),
        F.col("c_dest").alias("country"),
        "ind_use",
    ).agg(F.sum("OBS_VALUE").alias("value"))


def io_final_taxes(flows: DataFrame, members: Sequence[str],
                   years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Product taxes on each member's final uses; export product taxes are 0
    for every member and year whatever the input holds."""
    rows = calibration_window(flows, years).where(
        (F.col("c_orig") == DOMESTIC) & (F.col("ind_ava") == "D21X31")
        & F.col("c_dest").isin(list(members)) & F.col("ind_use").isin(list(FINAL_TAXES))
    )
    taxes = rows.groupBy(
        "year",
        _code_map(FINAL_TAXES)[F.col("ind_use")].alias("variable"),
        F.col("c_dest").alias("country"),
    ).agg(F.sum("OBS_VALUE").alias("value"))
    return taxes.unionByName(export_tax_zeros(flows.sparkSession, members, years))


def export_tax_zeros(spark, members: Sequence[str],
                     years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """``taxes_products_export`` fixed at 0 per member and year (``year, variable, country, value``)."""
    return (
        spark.range(years[0], years[1] + 1)
        .select(F.col("id").cast("int").alias("year"))
        .select(
            "year",
            F.lit("taxes_products_export").alias("variable"),
            F.explode(F.array(*[F.lit(g) for g in members])).alias("country"),
            F.lit(0.0).alias("value"),
        )
    )


IO_OUTPUT_COLUMNS = ("variable", "geo", "counterpart", "industry", "use", "year", "value")


def io_outputs(flows: DataFrame, members: Sequence[str],
               years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """All six IO aggregates of the annual bundle in one table.

    Same rows as the union of io_intermediate, io_final_demand, io_exports,
    io_imports, io_value_added and io_final_taxes, in long form: ``geo`` is
    the member the value belongs to, ``counterpart`` the pooled origin of
    intermediate and final use, ``industry`` the supplying industry (the using
    industry for value added) and ``use`` the using industry of intermediate
    use. A flow feeds at most one output besides imports, so one aggregate with
    the output's name in its key serves all of them without copying a row.
    Imports are few sums over flows that also count as ROW supply; they have a
    small aggregate of their own.
    """
    m = list(members)
    ind, none = list(INDUSTRIES), F.lit(None).cast("string")
    c_orig, c_dest, ind_ava, ind_use = (F.col(c) for c in ("c_orig", "c_dest", "ind_ava", "ind_use"))
    foreign_supply = c_orig.isNotNull() & (c_orig != DOMESTIC) & c_dest.isin(m) & ind_ava.isin(ind)
    domestic = (c_orig == DOMESTIC) & c_dest.isin(m)
    variable = (
        F.when(foreign_supply & ind_use.isin(ind), "interm_consumption")
        .when(foreign_supply & ind_use.isin(list(FINAL_USES)), _code_map(FINAL_USES)[ind_use])
        .when(c_orig.isin(m) & ~c_dest.isin(m) & ind_ava.isin(ind), "exports")
        .when(domestic & ind_use.isin(ind) & ind_ava.isin(list(VALUE_ADDED)), _code_map(VALUE_ADDED)[ind_ava])
        .when(domestic & (ind_ava == "D21X31") & ind_use.isin(list(FINAL_TAXES)), _code_map(FINAL_TAXES)[ind_use])
    )
    rows = calibration_window(flows, years).where(c_dest.isin(m) | c_orig.isin(m)).withColumn("variable", variable)
    exported, supplied = F.col("variable") == "exports", c_orig != DOMESTIC
    sums = rows.where(F.col("variable").isNotNull()).groupBy(
        "variable",
        F.when(exported, c_orig).otherwise(c_dest).alias("geo"),
        F.when(supplied & ~exported, bucket_others("c_orig", m)).alias("counterpart"),
        F.when(supplied, ind_ava).when(ind_use.isin(ind), ind_use).alias("industry"),
        F.when(F.col("variable") == "interm_consumption", ind_use).alias("use"),
        "year",
    ).agg(F.sum("OBS_VALUE").alias("value"))
    imports = io_imports(flows, m, years).select(
        F.lit("imports").alias("variable"), F.col("destination").alias("geo"), none.alias("counterpart"),
        F.col("ind_ava").alias("industry"), none.alias("use"), "year", F.col("imports").alias("value"))
    zeros = export_tax_zeros(flows.sparkSession, m, years).select(
        "variable", F.col("country").alias("geo"), none.alias("counterpart"), none.alias("industry"),
        none.alias("use"), "year", "value")
    return sums.select(*IO_OUTPUT_COLUMNS).unionByName(imports).unionByName(zeros)


def io_cube_dense(flows: DataFrame, members: Sequence[str],
                  years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Dense intermediate-consumption cube with axis positions.

    The grid is generated from ``spark.range`` over the linear cell index (no
    cross join): every cell's positions are recovered by div/mod, so the grid
    is split evenly across tasks, and the range carries an exact row count, so
    the optimizer never mistakes the cube for a small, broadcastable table. The sparse sums are keyed by the same linear
    index, and one left join on a single long key fills the grid; an absent
    cell is 0, a present cell whose sum is NULL stays NULL.
    """
    spark = flows.sparkSession
    m = list(members)
    n_orig, n_dest, n_ind = len(m) + 1, len(m), len(INDUSTRIES)
    n_year = years[1] - years[0] + 1
    total = n_year * n_orig * n_dest * n_ind * n_ind

    orig_pos = {g: i for i, g in enumerate(m)}
    orig_pos[REST_OF_WORLD] = len(m)
    ind_pos = {c: i for i, c in enumerate(INDUSTRIES)}

    def pos(col: Column, mapping: dict[str, int]) -> Column:
        items = []
        for k, v in mapping.items():
            items += [F.lit(k), F.lit(v)]
        return F.create_map(*items)[col]

    def linear(y: Column, o: Column, d: Column, a: Column, u: Column) -> Column:
        return (((((y.cast("long") * n_orig) + o) * n_dest + d) * n_ind + a) * n_ind + u)

    sparse = io_intermediate(flows, m, years).select(
        linear(
            F.col("year") - years[0],
            pos(F.col("origin"), orig_pos),
            pos(F.col("destination"), orig_pos),
            pos(F.col("ind_ava"), ind_pos),
            pos(F.col("ind_use"), ind_pos),
        ).alias("cell"),
        F.col("interm_consumption").alias("sum_value"),
        F.lit(True).alias("present"),
    )

    cell = F.col("id")
    u = cell % n_ind
    a = F.floor(cell / n_ind) % n_ind
    d = F.floor(cell / (n_ind * n_ind)) % n_dest
    o = F.floor(cell / (n_ind * n_ind * n_dest)) % n_orig
    y = F.floor(cell / (n_ind * n_ind * n_dest * n_orig))
    origins = F.array(*[F.lit(g) for g in m + [REST_OF_WORLD]])
    dests = F.array(*[F.lit(g) for g in m])
    inds = F.array(*[F.lit(c) for c in INDUSTRIES])
    grid = spark.range(0, total).select(
        cell.alias("cell"),
        (y + years[0]).cast("int").alias("year"),
        o.cast("int").alias("origin_pos"),
        d.cast("int").alias("destination_pos"),
        a.cast("int").alias("ind_ava_pos"),
        u.cast("int").alias("ind_use_pos"),
    )
    joined = grid.join(sparse, "cell", "left")
    return joined.select(
        "year",
        F.element_at(origins, F.col("origin_pos") + 1).alias("origin"),
        F.element_at(dests, F.col("destination_pos") + 1).alias("destination"),
        F.element_at(inds, F.col("ind_ava_pos") + 1).alias("ind_ava"),
        F.element_at(inds, F.col("ind_use_pos") + 1).alias("ind_use"),
        "origin_pos",
        "destination_pos",
        "ind_ava_pos",
        "ind_use_pos",
        F.when(F.col("present").isNull(), F.lit(0.0)).otherwise(F.col("sum_value")).alias("value"),
    )


# Rows that a task of ``count_copies`` should hold, and the most parts to deal rows out to:
# beyond 200, Spark's default, a task holds its rows in memory to sort them by part.
ROWS_PER_PART, MOST_PARTS = 500_000, 200


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """Each distinct row once, with the number of its copies as ``name``.

    An aggregate over all columns would first hold the distinct rows of a whole
    file split in each task. Here rows are dealt out by their hash first, to as
    many parts as their number asks for, so a task holds its part only. Rows
    with very many copies would all go to one part; a sketch finds them, and
    they are counted where they are read.
    """
    hashed = rows.withColumn("_row", F.xxhash64(*rows.columns))
    found = hashed.agg(F.count(F.lit(1)).alias("n"), F.expr("approx_top_k(_row, 1000, 10000)").alias("top")).first()
    often = [t["item"] for t in found["top"] if t["count"] > max(ROWS_PER_PART // 5, found["n"] // 1000)]
    parts = min(MOST_PARTS, found["n"] // ROWS_PER_PART + 1)

    def counted(some: DataFrame) -> DataFrame:
        return some.groupBy("_row", *rows.columns).agg(F.count(F.lit(1)).alias(name)).drop("_row")

    if not often:
        return counted(hashed.repartition(parts, "_row"))
    many = F.col("_row").isin(often)
    return counted(hashed.where(~many).repartition(parts, "_row")).unionByName(counted(hashed.where(many)))


def io_flows_quality(flows: DataFrame) -> DataFrame:
    """Suspect-row counts per year and shard: NULL origins and values, codes
    that differ from their upper-cased trimmed form, exact repeats, negatives.

    Repeats are rows minus distinct rows. Nearly all rows are distinct, so
    ``count_copies`` deals them out before it counts; the per-row tests are
    functions of the columns, so the second aggregate weights them by the copies.
    """
    def odd(col: str) -> Column:
        c = F.col(col)
        return c.isNotNull() & (c != F.upper(F.trim(c)))

    def copies_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_copies")).otherwise(0))

    counts = count_copies(flows, "_copies").groupBy("TIME_PERIOD", "shard").agg(
        F.sum("_copies").alias("rows"),
        copies_where(F.col("c_orig").isNull()).alias("null_origin"),
        copies_where(F.col("OBS_VALUE").isNull()).alias("null_value"),
        copies_where(odd("c_orig") | odd("c_dest")).alias("odd_code"),
        F.count(F.lit(1)).alias("distinct_rows"),
        copies_where(F.col("OBS_VALUE") < 0).alias("negative"),
    )
    return counts.select(
        "TIME_PERIOD",
        "shard",
        "rows",
        "null_origin",
        "null_value",
        "odd_code",
        (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
        "negative",
    )


def io_output_balance(flows: DataFrame, members: Sequence[str],
                      years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Gross output of each member industry measured twice: from its sales
    (its row: every destination and use, intermediate and final) and from its
    costs (its column: inputs from every origin plus the DOM value-added and
    tax rows). In a balanced table the two agree; ``gap`` is sales - costs.

    One scan: each row contributes to its supplier's sales and to its user's
    costs through a two-element explode, then one hash aggregate.
    """
    m, ind = list(members), list(INDUSTRIES)
    is_sale = F.col("c_orig").isin(m) & F.col("ind_ava").isin(ind)
    is_cost = F.col("c_dest").isin(m) & F.col("ind_use").isin(ind) & F.col("c_orig").isNotNull()
    rows = calibration_window(flows, years).where(is_sale | is_cost)
    sides = F.array_compact(F.array(
        F.when(is_sale, F.struct(F.col("c_orig").alias("country"), F.col("ind_ava").alias("industry"),
                                 F.lit(True).alias("sale"))),
        F.when(is_cost, F.struct(F.col("c_dest").alias("country"), F.col("ind_use").alias("industry"),
                                 F.lit(False).alias("sale"))),
    ))
    parts = rows.select("year", "OBS_VALUE", F.explode(sides).alias("_s"))
    out = parts.groupBy("year", F.col("_s.country").alias("country"),
                        F.col("_s.industry").alias("industry")).agg(
        F.sum(F.when(F.col("_s.sale"), F.col("OBS_VALUE"))).alias("output_sales"),
        F.sum(F.when(~F.col("_s.sale"), F.col("OBS_VALUE"))).alias("output_costs"),
    )
    return out.withColumn("gap", F.col("output_sales") - F.col("output_costs"))


def io_technical_coefficients(flows: DataFrame, members: Sequence[str],
                              years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Input coefficients: intermediate use of (origin, ind_ava) by
    (destination, ind_use) over the using industry's gross output (its cost
    total, as in io_output_balance); NULL where that output is 0 or missing.

    One scan and one aggregate give both the intermediate cells and the cost
    totals (a row tagged as both feeds both); the totals reach their cells
    through a window over the aggregated rows.
    """
    m, ind = list(members), list(INDUSTRIES)
    none = F.lit(None).cast("string")
    use = F.col("c_dest").isin(m) & F.col("ind_use").isin(ind) & F.col("c_orig").isNotNull()
    cell = use & (F.col("c_orig") != DOMESTIC) & F.col("ind_ava").isin(ind)
    tags = F.array_compact(F.array(
        F.when(cell, F.struct(bucket_others("c_orig", m).alias("origin"), F.col("ind_ava").alias("ind_ava"))),
        F.struct(none.alias("origin"), none.alias("ind_ava")),
    ))
    rows = calibration_window(flows, years).where(use).select(
        "year", F.col("c_dest").alias("destination"), "ind_use", "OBS_VALUE", F.explode(tags).alias("_t"))
    sums = rows.groupBy("year", "destination", "ind_use", F.col("_t.origin").alias("origin"),
                        F.col("_t.ind_ava").alias("ind_ava")).agg(F.sum("OBS_VALUE").alias("_sum"))
    # The total rides to its cells through a window over the aggregated cells of
    # one using industry (at most origins x industries rows), not a second scan.
    w = Window.partitionBy("year", "destination", "ind_use")
    total = F.max(F.when(F.col("origin").isNull(), F.col("_sum"))).over(w)
    j = sums.select("*", total.alias("output")).where(F.col("origin").isNotNull()).withColumnRenamed(
        "_sum", "interm_consumption")
    return j.select("year", "origin", "destination", "ind_ava", "ind_use", "interm_consumption",
                    "output", F.try_divide(F.col("interm_consumption"), F.col("output")).alias("coefficient"))
