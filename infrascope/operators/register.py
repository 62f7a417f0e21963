"""Assembling the asset register and its plan from per-kind source tables.

Sources come in six layouts: network lines, gas terminals, gas pipes, gas
stores and heat technologies share one layout; generators have their own
(a number and name, a bus or hub by layer, a gas node, a commissioning year
and a retirement year); wind and solar rows carry three capacities for one
location. The register has one row per asset; the plan one row per asset and
build year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Technical lifetime in years of the simple kinds.
KIND_LIFETIMES = {"elec_line": 50, "gas_terminal": 50, "gas_pipe": 50, "gas_store": 50, "heat_tech": 7}
RENEWABLE_LIFETIME = 50

# Renewable assets made from one wind-and-solar row: (name prefix, type, capacity column, asset kind).
RENEWABLE_PARTS = [
    ("Onshorewind", "onshorewind", "onshore_mw", "wind"),
    ("Offshorewind", "offshorewind", "offshore_mw", "wind"),
    ("PV", "pv", "pv_mw", "solar"),
]
# Name suffix of renewable assets by system layer (2 hub, 1 transmission bus).
LAYER_TAGS = {2: "EH", 1: "Tran"}

REGISTER_COLUMNS = ["name", "asset_kind", "type", "sys_layer", "location", "to_location", "capacity_mw",
                    "capital_cost", "lifetime", "build_years"]


def _years(column: str) -> Column:
    """An asset's one build year as a list, empty if unknown."""
    return F.array_compact(F.array(F.col(column).cast("int"))).alias("build_years")


def simple_kind(df: DataFrame, kind: str) -> DataFrame:
    """Register rows of a simple kind: ``(name, location, to_location,
    sys_layer, capacity_mw, capital_cost, build_year)`` in, the kind's fixed
    lifetime attached."""
    return df.select(
        "name", F.lit(kind).alias("asset_kind"), F.lit(kind).alias("type"),
        F.col("sys_layer").cast("int"), "location", "to_location", F.col("capacity_mw").cast("double"),
        F.col("capital_cost").cast("double"), F.lit(KIND_LIFETIMES[kind]).cast("double").alias("lifetime"),
        _years("build_year"))


def generators(df: DataFrame) -> DataFrame:
    """Generator rows ``(gen_num, gen_name, sys_layer, bus, hub, gas_node,
    max_power_mw, type, year, retire)`` to register rows: the name joins
    number and name, the location is the bus on layer 1 and the hub on layer
    2 (other layers fail the job), and the lifetime runs to retirement."""
    layer = F.col("sys_layer").cast("int")
    location = (F.when(layer == 1, F.col("bus")).when(layer == 2, F.col("hub"))
                .otherwise(F.raise_error(F.concat(F.lit("no location for generator "),
                                                  F.col("gen_num").cast("string")))))
    return df.select(
        F.concat_ws("_", F.col("gen_num").cast("string"), "gen_name").alias("name"),
        F.lit("generator").alias("asset_kind"), F.col("type").cast("string"), layer.alias("sys_layer"),
        location.alias("location"), F.col("gas_node").cast("string").alias("to_location"),
        F.col("max_power_mw").cast("double").alias("capacity_mw"), F.lit(0.0).alias("capital_cost"),
        (F.col("retire") - F.col("year")).cast("double").alias("lifetime"), _years("year"))


def renewables(df: DataFrame) -> DataFrame:
    """Each wind-and-solar row ``(number, location, sys_layer, year, onshore_mw,
    offshore_mw, pv_mw)`` to three register rows, named by type, row number,
    location and layer tag.

    What is added at a location in another year is an asset of its own, so it
    serves from that year on. A part without capacity is never built."""
    tags = F.create_map(*[F.lit(x) for kv in LAYER_TAGS.items() for x in kv])
    parts = F.array(*[F.struct(F.lit(p).alias("prefix"), F.lit(t).alias("type"), F.col(c).cast("double").alias("mw"),
                               F.lit(k).alias("kind")) for p, t, c, k in RENEWABLE_PARTS])
    layer = F.col("sys_layer").cast("int")
    return df.select("*", F.explode(parts).alias("_p")).select(
        F.concat_ws("_", "_p.prefix", "number", "location", tags[layer]).alias("name"),
        F.col("_p.kind").alias("asset_kind"), "_p.type", layer.alias("sys_layer"), "location",
        F.lit(None).cast("string").alias("to_location"), F.col("_p.mw").alias("capacity_mw"),
        F.lit(None).cast("double").alias("capital_cost"), F.lit(float(RENEWABLE_LIFETIME)).alias("lifetime"),
        F.array_compact(F.array(F.when(F.col("_p.mw").isNotNull(), F.col("year").cast("int")))).alias("build_years"))


def build_register(simple: dict[str, DataFrame], gens: DataFrame, wind_solar: DataFrame) -> DataFrame:
    """One register, a row per asset with its build years, from the per-kind sources.

    ``simple`` maps each simple kind to its source table. The result has
    :data:`REGISTER_COLUMNS`; :func:`plan_of` gives its plan.
    """
    parts = [simple_kind(df, kind) for kind, df in simple.items()] + [generators(gens), renewables(wind_solar)]
    return reduce(DataFrame.unionByName, [p.select(*REGISTER_COLUMNS) for p in parts])


def plan_of(register: DataFrame) -> DataFrame:
    """The plan ``(name, build_year)`` of a register."""
    return register.select("name", F.explode("build_years").alias("build_year")).distinct()
