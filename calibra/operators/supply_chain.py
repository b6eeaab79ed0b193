"""Effects that spread through the international supply chain, by repeated sparse products.

The matrix holds the weight of every supplier in the costs of every using industry. It is
written once, dealt by using industry, and read again in each round. What passes from round
to round has one row per member industry, so the code lists bound it, however large the
flow table grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibra.operators.flows import io_intermediate, io_value_added
from calibra.session import cut_lineage, write_and_read

INDUSTRY = ("country", "industry")
ROUNDS = 30
# Rounds planned together; a longer plan costs more to prepare than a written result.
ROUNDS_PER_PLAN = 6

# Tariff rates of the studied scenarios, by (buying country, supplying country).
TARIFFS: dict[int, dict[tuple[str, str], float]] = {
    1: {("USA", "CAN"): 0.25},
    2: {("USA", "CAN"): 0.25, ("CAN", "USA"): 0.25},
}


def cost_weights(flows: DataFrame, members: Sequence[str], year: int) -> DataFrame:
    """(country, industry, supplier_country, supplier_industry, weight): what a member
    industry buys from each supplier, as a share of its cost.

    Cost is all intermediate inputs, from non-members too, plus value added and taxes; NULL
    counts as 0. Value added has a row without a supplier, so an industry that buys nothing
    is there as well. Industries with cost 0 or less are left out.
    """
    value = lambda name: F.coalesce(name, F.lit(0.0)).alias("value")
    inputs = io_intermediate(flows, members, (year, year)).select(
        F.col("destination").alias("country"), F.col("ind_use").alias("industry"),
        F.col("origin").alias("supplier_country"), F.col("ind_ava").alias("supplier_industry"), value("interm_consumption"))
    none = F.lit(None).cast("string")
    added = io_value_added(flows, members, (year, year)).select(
        "country", F.col("ind_use").alias("industry"), none, none, value("value"))
    cost = F.sum("value").over(Window.partitionBy(*INDUSTRY))
    return inputs.union(added).withColumn("cost", cost).where("cost > 0").select(
        *INDUSTRY, "supplier_country", "supplier_industry", (F.col("value") / F.col("cost")).alias("weight"))


def tariff_cost_push(flows: DataFrame, members: Sequence[str], year: int = 2022, rounds: int = ROUNDS,
                     tariffs: Mapping[int, Mapping[tuple[str, str], float]] = TARIFFS) -> DataFrame:
    """(scenario, country, industry, direct, total): price rise of each member industry in percent.

    In every round an industry passes on what its suppliers added in the round before and
    the tariffs on them, by their weight in its cost. ``direct`` is the first round, ``total``
    the last. Prices of non-members stay as they are.
    """
    weights = write_and_read(cost_weights(flows, members, year).repartition(*INDUSTRY), "cost_weights")

    def rate(scenario: int):
        out = F.lit(0.0)
        for (buyer, supplier), r in tariffs[scenario].items():
            out = F.when((F.col("country") == buyer) & (F.col("supplier_country") == supplier), r).otherwise(out)
        return out

    def next_round(change: DataFrame | None) -> DataFrame:
        rows = weights
        if change is not None:
            before = change.select(F.col("country").alias("supplier_country"), F.col("industry").alias("supplier_industry"),
                                   *(F.col(f"s{s}").alias(f"before{s}") for s in tariffs))
            rows = weights.join(F.broadcast(before), ["supplier_country", "supplier_industry"], "left")
        passed = lambda s: F.coalesce(F.col(f"before{s}"), F.lit(0.0)) if change is not None else F.lit(0.0)
        return rows.groupBy(*INDUSTRY).agg(*(F.sum(F.col("weight") * (passed(s) + rate(s))).alias(f"s{s}") for s in tariffs))

    direct = change = cut_lineage(next_round(None))
    for n in range(2, rounds + 1):
        change = next_round(change)
        if n % ROUNDS_PER_PLAN == 0 or n == rounds:
            change = cut_lineage(change)
    long = lambda df, name: df.select(*INDUSTRY, F.explode(F.map_from_arrays(
        F.array(*(F.lit(s) for s in tariffs)), F.array(*(F.col(f"s{s}") * 100 for s in tariffs)))).alias("scenario", name))
    return long(direct, "direct").join(long(change, "total"), ["scenario", *INDUSTRY]).select(
        "scenario", *INDUSTRY, "direct", "total")
