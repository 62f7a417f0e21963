"""Asset register operators: records, retirements, lifetimes and costs.

An asset record has a ``name``, an ``asset_kind``, a layer and location,
quantities as ``struct<value, unit>`` and kind-specific ``props``. A record
named ``<name>_retire`` marks the retirement of ``<name>``; it is not an asset
itself. Plans list ``(strategy, name, build_year)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETIRE_SUFFIX = "_retire"

# Register groups by asset kind; records named with the retirement suffix form
# their own group and kinds not listed fall into "unknown".
ASSET_GROUPS = {
    "generator": "generator",
    "gas_store": "store",
    "gas_terminal": "terminal",
    "wind": "wind_solar",
    "solar": "wind_solar",
    "gas_pipe": "pipe",
    "elec_line": "line",
    "heat_tech": "heat",
    "rail_station": "rail",
    "road_expansion": "road",
    "broadband_upgrade": "broadband",
}

# Generator type codes of the supply model, by type name.
GENERATOR_TYPE_CODES = {
    "ccgt": 1, "ocgt": 2, "coal": 3, "nuclear": 4, "gas_chp": 8,
    "interconnector": 11, "pumped_storage": 15,
}
# Types connected to a gas node.
GAS_FIRED_TYPES = [1, 8]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _lit_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def distinct_records(assets: DataFrame) -> DataFrame:
    """One record per name (records sharing a name are copies)."""
    return assets.dropDuplicates(["name"])


def is_retirement(name: str | Column = "name") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(RETIRE_SUFFIX)


def live_records(assets: DataFrame) -> DataFrame:
    """Distinct records that are assets, retirement markers left out."""
    return distinct_records(assets).where(~is_retirement())


def quantity_in(col: str, unit: str = "MW") -> Column:
    """Value of a ``struct<value, unit>`` quantity in MW (or MWh...): values
    in the unit one thousand times larger (GW, GWh) are multiplied by 1000."""
    big = {"MW": "GW", "MWh": "GWh", "kW": "MW"}[unit]
    v = F.col(f"{col}.value")
    return F.when(F.col(f"{col}.unit") == big, v * 1000).otherwise(v)


def route_assets(assets: DataFrame) -> DataFrame:
    """Each distinct record with its register group."""
    group = (F.when(is_retirement(), F.lit("retirement"))
             .otherwise(F.coalesce(_lit_map(ASSET_GROUPS)[F.col("asset_kind")], F.lit("unknown"))))
    return distinct_records(assets).select("name", "asset_kind", group.alias("group"))


def generator_type_code(raw: str | Column) -> Column:
    """Type code from a code or a name; null when neither is known."""
    t = F.lower(F.trim(F.col(raw) if isinstance(raw, str) else raw))
    by_name = _lit_map(GENERATOR_TYPE_CODES)[t]
    as_code = t.try_cast("int")
    known = F.array(*[F.lit(c) for c in sorted(GENERATOR_TYPE_CODES.values())])
    return F.coalesce(by_name, F.when(F.array_contains(known, as_code), as_code)).cast("int")


def normalise_generators(assets: DataFrame) -> DataFrame:
    """Generator records checked, typed and connected.

    ``valid`` says that capacity, capital cost, lifetime, location and a known
    type are all present. Layer-2 generators connect to the hub at their
    location, others to the bus there; gas-fired types also to their gas node.
    """
    gens = live_records(assets).where(F.col("asset_kind") == "generator")
    code = generator_type_code(F.col("props")["gen_type"])
    out = gens.select(
        "name",
        code.alias("type_code"),
        quantity_in("capacity", "MW").alias("capacity_mw"),
        F.col("capital_cost.value").alias("capital_cost"),
        F.col("technical_lifetime.value").alias("lifetime"),
        F.when(F.col("sys_layer") == 2, F.col("location")).alias("hub"),
        F.when((F.col("sys_layer") != 2) | F.col("sys_layer").isNull(), F.col("location")).alias("bus"),
        F.when(code.isin(GAS_FIRED_TYPES), F.col("props")["gas_node"]).alias("gas_node"),
        "location",
    )
    valid = (F.col("capacity_mw").isNotNull() & F.col("capital_cost").isNotNull()
             & F.col("lifetime").isNotNull() & F.col("location").isNotNull() & F.col("type_code").isNotNull())
    return out.withColumn("valid", valid).drop("location")


def retire_assets(assets: DataFrame) -> DataFrame:
    """Distinct asset records with every retired asset removed.

    The retired names are the retirement records' names with the suffix
    stripped; the anti join shuffles on name (or broadcasts the retired list
    when the planner measures it small).
    """
    records = distinct_records(assets)
    retired = (records.where(is_retirement())
               .select(F.expr(f"left(name, length(name) - {len(RETIRE_SUFFIX)})").alias("name")))
    return records.where(~is_retirement()).join(retired, "name", "left_anti")


def planned_assets(plans: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct plan rows joined to their asset records (unmatched rows drop)."""
    return plans.select("strategy", "name", "build_year").distinct().join(live_records(assets), "name")


def lifetime_years() -> Column:
    return F.col("technical_lifetime.value")


def asset_lifespan(plans: DataFrame, assets: DataFrame, base_year: int = 2015) -> DataFrame:
    """End year and status of every planned asset relative to ``base_year``."""
    p = planned_assets(plans, assets)
    return p.select(
        "strategy", "name", "build_year",
        (F.col("build_year") + lifetime_years()).cast("int").alias("end_year"),
        F.when(F.col("build_year") < base_year, F.lit("existing")).otherwise(F.lit("planned")).alias("status"))


def assets_in_service(run_years: DataFrame, plans: DataFrame, assets: DataFrame) -> DataFrame:
    """Assets in force in each run year.

    ``run_years`` holds ``(model_run, strategy, timestep)``. An asset serves
    from its earliest planned build year up to, not including, build year plus
    lifetime; a null lifetime never ends. The join on strategy fans each plan
    row out to the years of every run using that strategy.
    """
    p = planned_assets(plans, assets)
    first = (p.groupBy("strategy", "name")
             .agg(F.min("build_year").alias("build_year"),
                  F.first("asset_kind").alias("asset_kind"),
                  F.first(lifetime_years()).alias("lifetime")))
    joined = run_years.join(first, "strategy")
    live = (F.col("build_year") <= F.col("timestep")) & (
        F.col("lifetime").isNull() | (F.col("timestep") < F.col("build_year") + F.col("lifetime")))
    return joined.where(live).select("model_run", "timestep", "name", "asset_kind", "build_year")


def capacity_by_location(assets: DataFrame) -> DataFrame:
    """Onshore wind, offshore wind and solar MW per layer and location."""
    kind = (F.when(F.col("asset_kind") == "solar", F.lit("solar"))
            .when(F.col("props")["subtype"] == "offshore", F.lit("offshore"))
            .otherwise(F.lit("onshore")))
    rows = (live_records(assets)
            .where(F.col("asset_kind").isin("wind", "solar") & F.col("capacity.value").isNotNull())
            .select("sys_layer", "location", kind.alias("type"), quantity_in("capacity", "MW").alias("mw")))
    sums = [F.coalesce(F.sum(F.when(F.col("type") == t, F.col("mw"))), F.lit(0.0)).alias(t)
            for t in ("onshore", "offshore", "solar")]
    return rows.groupBy("sys_layer", "location").agg(*sums)


def capital_recovery_factor(rate: float, years: Column) -> Column:
    """``r(1+r)^n / ((1+r)^n - 1)``, or ``1/n`` at a zero rate."""
    if rate == 0:
        return F.try_divide(F.lit(1.0), years)
    g = F.pow(F.lit(1.0 + rate), years)
    return F.try_divide(F.lit(rate) * g, g - 1)


def levelised_cost(assets: DataFrame, rate: float = 0.07, capacity_factor: float = 0.8) -> DataFrame:
    """Capital recovery factor and levelised capital cost per generator.

    ``lcoe = capital_cost * crf / (8760 * capacity_factor * capacity_mw)``;
    null when an input is missing or the capacity is 0. No fuel or running
    cost is included.
    """
    gens = live_records(assets).where(F.col("asset_kind") == "generator")
    n = lifetime_years()
    crf = capital_recovery_factor(rate, n)
    cap = quantity_in("capacity", "MW")
    lcoe = F.try_divide(F.col("capital_cost.value") * crf,
                        F.when(cap != 0, F.lit(8760.0 * capacity_factor) * cap))
    return gens.select("name", crf.alias("crf"), lcoe.alias("lcoe"))


def total_cost_of_ownership(assets: DataFrame, kind: str = "broadband_upgrade", opex_share: float = 0.1,
                            rate: float = 0.035, years: int = 10) -> DataFrame:
    """Capital cost plus ``years`` of yearly operating cost (``opex_share`` of
    it), discounted at ``rate``. The discount sum is a constant folded into
    one multiplier."""
    annuity = sum(opex_share / (1 + rate) ** t for t in range(1, years + 1))
    c = F.col("capital_cost.value")
    return (distinct_records(assets).where(F.col("asset_kind") == kind)
            .select("name", c.alias("capital_cost"), (c + c * F.lit(annuity)).alias("tco")))


def number_assets(assets: DataFrame) -> DataFrame:
    """Consecutive 1-based ids within each asset kind, in name order.

    Ranking uses range-partitioned slices (see ``ordering``), so a kind with
    most of the register is still numbered by many tasks.
    """
    from infrascope.operators.ordering import ranked_running_sum
    recs = live_records(assets).select("asset_kind", "name")
    return (ranked_running_sum(recs, ["asset_kind"], ["name"], rank="asset_id")
            .select("asset_kind", "name", F.col("asset_id").cast("long")))


def station_name(station: str | Column, nlc: str | Column, mode: str | Column) -> Column:
    """Register name of a rail station: ``new<Name without spaces>_<nlc>_<mode>``."""
    return F.concat(F.lit("new"), F.regexp_replace(_c(station), " ", ""), F.lit("_"),
                    _c(nlc).cast("string"), F.lit("_"), _c(mode))


def station_register(usage: DataFrame, year: int = 2015, lifetime: int = 100,
                     build_year: int = 1975) -> DataFrame:
    """Rail station assets from one year of station usage.

    One asset per station code; a code listed under several names takes the
    smallest register name. Lifetime and build year are fixed.
    """
    rows = usage.where(F.col("year") == year).select(
        "nlc", station_name("station_name", "nlc", "mode").alias("name"), "lad_code")
    pick = rows.groupBy("nlc").agg(F.min(F.struct("name", "lad_code")).alias("_p"))
    return pick.select("nlc", F.col("_p.name").alias("name"), F.col("_p.lad_code").alias("lad_code"),
                       F.lit(lifetime).alias("lifetime"), F.lit(build_year).alias("build_year"))


def station_plan(register: DataFrame) -> DataFrame:
    """Plan rows ``(name, build_year)`` of a station register."""
    return register.select("name", "build_year")


def station_base_demand(register: DataFrame, usage: DataFrame, base_year: int = 2015) -> DataFrame:
    """Base-year usage attached to every station; counts truncated to long."""
    base = (usage.where(F.col("year") == base_year)
            .groupBy("nlc").agg(F.max("year_usage").alias("year_usage"),
                                F.max("day_usage").alias("day_usage")))
    j = register.join(base, "nlc", "left")
    status = F.when(F.col("build_year") < base_year, F.lit("existing")).otherwise(F.lit("planned"))
    return j.select("nlc", "name", F.col("year_usage").cast("long").alias("year_usage"),
                    F.col("day_usage").cast("long").alias("day_usage"), status.alias("status"))
