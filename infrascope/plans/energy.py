"""Energy jobs: demand corrections and totals, region and calendar
conversion for the supply model, generation mix, emissions and peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.functions.calendars import hour_date, hour_name, week_ending_sunday
from infrascope.operators.convert import (
    average_day_to_seasonal_week, convert_regions, convert_units, hours_to_seasonal_week, link_weights,
    regions_and_hours_to_seasonal_week)
from infrascope.operators.summarise import (
    combine_variables, exact_sum, national_hourly, peak_with_hour)
from infrascope.operators.joins import small
from infrascope.plans import inputs
from infrascope.session import job_dir, shared_dir
from infrascope.plans.sql_common import (
    CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE, LATEST_RUNS_CTE, NATIONAL_HOURLY_CTE, with_ctes)

# Demand correction factors, unconstrained set: outputs whose name contains
# the fuel are divided by its factor.
UNCONSTRAINED_CORRECTION = [("electricity", 0.9), ("gas", 0.7)]
# Constrained set, first match wins: heat pumps before other electricity, and
# each gas end use by name.
CONSTRAINED_CORRECTION = [("electricity_heat_pump", 1.5), ("electricity", 0.9), ("gas_boiler", 0.8),
                          ("gas_district_chp", 0.5), ("gas_non_heating", 0.7)]

# Combined fuel outputs of the demand model and the outputs summed into each.
COMBINED_OUTPUTS = {
    "elec_total": ["residential_electricity", "residential_electricity_heat_pump",
                   "service_electricity", "industry_electricity", "transport_electricity"],
    "gas_total": ["residential_gas_boiler", "service_gas_non_heating", "industry_gas_district_chp"],
}

# What the demand outputs to combine have in common.
CELL_OF_DEMAND = ["model_run", "timestep", "region", "interval"]

# Generation outputs of the supply model by category.
GENERATION_CATEGORY = {
    "elec_gen_ccgt": "fossil", "elec_gen_liquid_fuels": "fossil",
    "elec_gen_nuclear": "nuclear",
    "elec_gen_wind_onshore": "renewable", "elec_gen_wind_offshore": "renewable",
    "elec_gen_pv": "renewable",
}

EMISSION_OUTPUTS = {"elec": "emissions_elec", "heat": "emissions_heat", "gas": "emissions_gas"}

# Cooling water drawn per MWh of thermal generation, in megalitres.
COOLING_ML_PER_MWH = 150e-6


def _demand_cells(spark, root, cells: DataFrame | None = None) -> DataFrame:
    return inputs.cells(spark, root, cells=cells, by=CELL_OF_DEMAND).where(F.col("model") == "energy_demand")


def correction_factor(output_name, factors=UNCONSTRAINED_CORRECTION):
    """Factor of an output by the first fuel its name contains; else null."""
    expr = None
    for fuel, factor in factors:
        cond = F.col(output_name).contains(fuel) if isinstance(output_name, str) else output_name.contains(fuel)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def apply_correction_factors(df: DataFrame, factors=UNCONSTRAINED_CORRECTION) -> DataFrame:
    """Divide each listed output by its factor; unlisted outputs are dropped."""
    return (df.withColumn("factor", correction_factor("output_name", factors))
            .where(F.col("factor").isNotNull())
            .withColumn("value", F.col("value") / F.col("factor")))


def correct_energy_demand(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Energy demand outputs divided by their fuel's correction factor."""
    return apply_correction_factors(_demand_cells(spark, root, cells=cells)).select(
        "model_run", "output_name", "timestep", "region", "interval", "factor", "value")


CORRECT_ENERGY_DEMAND_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, f AS (SELECT *, CASE WHEN contains(output_name, 'electricity') THEN 0.9
                       WHEN contains(output_name, 'gas') THEN 0.7 END AS factor
        FROM clean_cells WHERE model = 'energy_demand')
SELECT model_run, output_name, timestep, region, "interval", factor, value / factor AS value
FROM f WHERE factor IS NOT NULL"""


def combine_energy_outputs(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Demand outputs summed cell by cell into combined fuel outputs."""
    return combine_variables(
        _demand_cells(spark, root, cells=cells), COMBINED_OUTPUTS,
        keys=["model_run", "timestep", "region", "interval"]).select(
        "model_run", "output_name", "timestep", "region", "interval", "value",
        "inputs_present", "complete")


COMBINE_ENERGY_OUTPUTS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, m(input, output, n) AS (VALUES
  ('residential_electricity', 'elec_total', 5), ('residential_electricity_heat_pump', 'elec_total', 5),
  ('service_electricity', 'elec_total', 5), ('industry_electricity', 'elec_total', 5),
  ('transport_electricity', 'elec_total', 5), ('residential_gas_boiler', 'gas_total', 3),
  ('service_gas_non_heating', 'gas_total', 3), ('industry_gas_district_chp', 'gas_total', 3))
SELECT c.model_run, m.output AS output_name, c.timestep, c.region, c."interval", sum(c.value) AS value,
       CAST(count(DISTINCT c.output_name) AS INT) AS inputs_present,
       count(DISTINCT c.output_name) = any_value(m.n) AS complete
FROM clean_cells c JOIN m ON c.output_name = m.input
WHERE c.model = 'energy_demand'
GROUP BY c.model_run, m.output, c.timestep, c.region, c."interval\""""


def _hub_weights(spark, root) -> DataFrame:
    return link_weights(inputs.table(spark, root, "region_links"), "lad_uk_2016_to_energy_hub")


def convert_regions_by_weights(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """District cells moved to energy hubs by link weights."""
    keys = ["model_run", "output_name", "timestep", "interval_dim", "interval"]
    cells = inputs.cells(spark, root, cells=cells, by=keys).where(F.col("region_dim") == "lad_uk_2016")
    return convert_regions(
        cells, _hub_weights(spark, root), keys=keys, target="hub",
    ).select("model_run", "output_name", "timestep", "hub", "interval_dim", "interval", "value")


CONVERT_REGIONS_BY_WEIGHTS_SQL = with_ctes(CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE) + """
SELECT c.model_run, c.output_name, c.timestep, w.hub, c.interval_dim, c."interval", sum(c.value * w.weight) AS value
FROM clean_cells c JOIN hub_weights w ON c.region = w.region
WHERE c.region_dim = 'lad_uk_2016'
GROUP BY ALL"""


def hourly_to_seasonal_week(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Hourly cells converted to seasonal-week means."""
    keys = ["model_run", "output_name", "timestep", "region"]
    cells = inputs.cells(spark, root, cells=cells, by=keys).where(F.col("interval_dim") == "hourly")
    return hours_to_seasonal_week(cells, keys).select(
        "model_run", "output_name", "timestep", "region", "member", "value")


_SEASONAL_MEMBER_SQL = """
  (CASE WHEN "interval" - 1 < 672 OR "interval" - 1 >= 7224 THEN 1 WHEN "interval" - 1 < 2856 THEN 2
        WHEN "interval" - 1 < 5040 THEN 3 ELSE 4 END - 1) * 168 + ("interval" - 1) % 168 + 1"""

HOURLY_TO_SEASONAL_WEEK_SQL = with_ctes(CLEAN_CELLS_CTE) + f"""
, m AS (SELECT *, {_SEASONAL_MEMBER_SQL} AS member FROM clean_cells WHERE interval_dim = 'hourly')
SELECT model_run, output_name, timestep, region, member,
       coalesce(sum(value), 0) / CASE WHEN member <= 24 THEN 14 ELSE 13 END AS value
FROM m GROUP BY model_run, output_name, timestep, region, member"""


def hub_seasonal_demand(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Hourly district electricity demand as hub seasonal-week MW.

    Districts go to hubs by link weights, hours to seasonal-week means, and
    GWh per hour becomes MW (times 1000), in one weighted aggregate.
    """
    cells = inputs.cells(spark, root, cells=cells).where(
        (F.col("output_name") == "residential_electricity") & (F.col("interval_dim") == "hourly"))
    return regions_and_hours_to_seasonal_week(
        cells, _hub_weights(spark, root), keys=["model_run", "timestep"], scale=1000.0,
    ).select("model_run", "timestep", "hub", "member", "value")


HUB_SEASONAL_DEMAND_SQL = with_ctes(CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE) + f"""
, h AS (SELECT c.model_run, c.timestep, w.hub, c."interval", sum(c.value * w.weight) AS value
        FROM clean_cells c JOIN hub_weights w ON c.region = w.region
        WHERE c.output_name = 'residential_electricity' AND c.interval_dim = 'hourly' GROUP BY ALL)
, m AS (SELECT *, {_SEASONAL_MEMBER_SQL} AS member FROM h)
SELECT model_run, timestep, hub, member,
       coalesce(sum(value), 0) / CASE WHEN member <= 24 THEN 14 ELSE 13 END * 1000 AS value
FROM m GROUP BY model_run, timestep, hub, member"""


def ev_demand_to_hubs(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Electric-vehicle average-day demand moved to hubs, kWh to MWh."""
    cells = inputs.cells(spark, root, cells=cells).where(
        (F.col("output_name") == "ev_electricity") & (F.col("interval_dim") == "annual_day_hours"))
    hubs = convert_regions(cells, _hub_weights(spark, root), keys=["model_run", "timestep", "interval"],
                           target="hub")
    return hubs.select("model_run", "timestep", "hub", "interval", (F.col("value") * 0.001).alias("value"))


EV_DEMAND_TO_HUBS_SQL = with_ctes(CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE) + """
SELECT c.model_run, c.timestep, w.hub, c."interval", sum(c.value * w.weight) * 0.001 AS value
FROM clean_cells c JOIN hub_weights w ON c.region = w.region
WHERE c.output_name = 'ev_electricity' AND c.interval_dim = 'annual_day_hours'
GROUP BY ALL"""


def ev_seasonal_demand(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Electric-vehicle average-day demand at energy hubs laid out on the
    672-member seasonal-week calendar, in MWh per hour, as the supply model
    reads it: each member takes the hub's value for its hour of day."""
    hubs = ev_demand_to_hubs(spark, root, cells=cells)
    return average_day_to_seasonal_week(hubs, ["model_run", "timestep", "hub"]).select(
        "model_run", "timestep", "hub", "member", "value")


EV_SEASONAL_DEMAND_SQL = with_ctes(CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE) + """
, h AS (SELECT c.model_run, c.timestep, w.hub, c."interval", sum(c.value * w.weight) * 0.001 AS value
        FROM clean_cells c JOIN hub_weights w ON c.region = w.region
        WHERE c.output_name = 'ev_electricity' AND c.interval_dim = 'annual_day_hours' GROUP BY ALL)
SELECT model_run, timestep, hub, CAST(k.range * 24 + "interval" AS INTEGER) AS member, value
FROM h, range(0, 28) k"""


def _gas_shares(spark, root) -> DataFrame:
    return link_weights(inputs.table(spark, root, "region_links"), "energy_hub_to_gas_node")


def remap_to_gas_nodes(hub_cells: DataFrame, shares: DataFrame, nodes: DataFrame,
                       keys: list[str], complete: str | None = None) -> DataFrame:
    """Hub values spread onto gas nodes by unnormalised shares.

    Every node of ``nodes`` (a fixed dimension, broadcast) appears for every
    slice of ``keys`` present in the input; a node without a share gets 0.
    Given the name of a flag in ``complete``, a node has it unless a hub that
    it draws on lacks it.
    """
    spread = convert_regions(hub_cells, shares, keys=keys, target="gas_node", complete=complete)
    node_list = nodes.agg(F.array_sort(F.collect_set("gas_node")).alias("_nodes"))
    grid = (hub_cells.select(*keys).distinct().crossJoin(small(node_list))
            .select(*keys, F.explode("_nodes").alias("gas_node")))
    out = grid.join(spread.withColumn("_hit", F.lit(True)), keys + ["gas_node"], "left")
    flag = [F.coalesce(complete, F.lit(True)).alias(complete)] if complete else []
    return out.select(*keys, "gas_node",
                      F.when(F.col("_hit"), F.col("value")).otherwise(F.lit(0.0)).alias("value"), *flag)


def remap_hubs_to_gas_nodes(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Hub gas emissions spread onto gas nodes by load shares."""
    cells = inputs.cells(spark, root, cells=cells).where(
        (F.col("output_name") == "emissions_gas") & (F.col("region_dim") == "energy_hub"))
    nodes = (inputs.table(spark, root, "region_members").where(F.col("region_dim") == "gas_node")
             .select(F.col("region_code").alias("gas_node")))
    return remap_to_gas_nodes(cells, _gas_shares(spark, root), nodes,
                              ["model_run", "timestep", "interval"]).select(
        "model_run", "timestep", "gas_node", "interval", "value")


REMAP_HUBS_TO_GAS_NODES_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, shares AS (SELECT upper(trim(src_code)) AS hub, dst_code AS gas_node, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(src_code)), dst_code ORDER BY line_no DESC) AS rn
    FROM region_links WHERE link_kind = 'energy_hub_to_gas_node' AND weight IS NOT NULL) WHERE rn = 1)
, c AS (SELECT * FROM clean_cells WHERE output_name = 'emissions_gas' AND region_dim = 'energy_hub')
, spread AS (SELECT c.model_run, c.timestep, c."interval", s.gas_node, sum(c.value * s.weight) AS value
             FROM c JOIN shares s ON c.region = s.hub GROUP BY ALL)
, grid AS (SELECT DISTINCT c.model_run, c.timestep, c."interval", n.region_code AS gas_node
           FROM c, (SELECT DISTINCT region_code FROM region_members WHERE region_dim = 'gas_node') n)
SELECT g.model_run, g.timestep, g.gas_node, g."interval",
       CASE WHEN s.gas_node IS NULL THEN 0.0 ELSE s.value END AS value
FROM grid g LEFT JOIN spread s USING (model_run, timestep, "interval", gas_node)"""


def reconcile_converted_totals(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Check that moving district results to hubs conserves each total.

    ``a_total`` sums the cells of districts that have weights, ``b_total`` the
    hub rows that :func:`convert_regions` makes of them.
    """
    keys = ["model_run", "output_name", "timestep"]
    cells = inputs.cells(spark, root, cells=cells).where(F.col("region_dim") == "lad_uk_2016")
    weights = _hub_weights(spark, root)
    districts = cells.groupBy(*keys, "region").agg(F.sum("value").alias("value"))
    hubs = convert_regions(districts, weights, keys, target="hub")
    before = (districts.join(weights.select(F.col("src").alias("region")).distinct(), "region", "left_semi")
              .groupBy(*keys).agg(F.sum("value").alias("a_total")))
    sums = before.join(hubs.groupBy(*keys).agg(F.sum("value").alias("b_total")), keys, "left")
    gap = F.col("b_total") - F.col("a_total")
    return sums.select(
        *keys, "a_total", "b_total", gap.alias("gap"),
        (F.abs(gap) < 1e-9 * F.greatest(F.lit(1.0), F.abs("a_total"))).alias("ok"))


RECONCILE_CONVERTED_TOTALS_SQL = with_ctes(CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE) + """
, c AS (SELECT * FROM clean_cells WHERE region_dim = 'lad_uk_2016')
, a AS (SELECT model_run, output_name, timestep, sum(value) AS a_total FROM c
        WHERE region IN (SELECT region FROM hub_weights) GROUP BY ALL)
, b AS (SELECT c.model_run, c.output_name, c.timestep, sum(c.value * w.weight) AS b_total
        FROM c JOIN hub_weights w ON c.region = w.region GROUP BY ALL)
SELECT a.model_run, a.output_name, a.timestep, a.a_total, b.b_total, b.b_total - a.a_total AS gap,
       abs(b.b_total - a.a_total) < 1e-9 * greatest(1, abs(a.a_total)) AS ok
FROM a LEFT JOIN b USING (model_run, output_name, timestep)"""


def generation_mix(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Generation by fossil, nuclear and renewable category per hour."""
    cat = F.create_map(*[F.lit(x) for kv in GENERATION_CATEGORY.items() for x in kv])[F.col("output_name")]
    c = inputs.cells(spark, root, cells=cells).where(F.col("model") == "energy_supply")
    return (c.withColumn("category", cat).where(F.col("category").isNotNull())
            .groupBy("model_run", "timestep", "interval", "category")
            .agg(F.sum("value").alias("generation")))


GENERATION_MIX_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, g AS (SELECT *, CASE WHEN output_name IN ('elec_gen_ccgt', 'elec_gen_liquid_fuels') THEN 'fossil'
                       WHEN output_name = 'elec_gen_nuclear' THEN 'nuclear'
                       WHEN output_name IN ('elec_gen_wind_onshore', 'elec_gen_wind_offshore', 'elec_gen_pv')
                       THEN 'renewable' END AS category
        FROM clean_cells WHERE model = 'energy_supply')
SELECT model_run, timestep, "interval", category, sum(value) AS generation
FROM g WHERE category IS NOT NULL GROUP BY ALL"""


def total_emissions(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Total emissions per run and year from the separately totalled outputs.

    One conditional sum per component in a single aggregate pass.
    """
    c = inputs.cells(spark, root, cells=cells).where(F.col("output_name").isin(list(EMISSION_OUTPUTS.values())))
    parts = [F.coalesce(F.sum(F.when(F.col("output_name") == out, F.col("value"))), F.lit(0.0)).alias(k)
             for k, out in EMISSION_OUTPUTS.items()]
    return (c.groupBy("model_run", "timestep").agg(*parts)
            .withColumn("total", F.col("elec") + F.col("heat") + F.col("gas")))


TOTAL_EMISSIONS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, timestep,
  coalesce(sum(value) FILTER (WHERE output_name = 'emissions_elec'), 0) AS elec,
  coalesce(sum(value) FILTER (WHERE output_name = 'emissions_heat'), 0) AS heat,
  coalesce(sum(value) FILTER (WHERE output_name = 'emissions_gas'), 0) AS gas,
  elec + heat + gas AS total
FROM clean_cells WHERE output_name IN ('emissions_elec', 'emissions_heat', 'emissions_gas')
GROUP BY ALL"""


def _national_hourly(spark, root, cells: DataFrame | None = None) -> DataFrame:
    return national_hourly(inputs.cells(spark, root, cells=cells, by=["model_run", "timestep", "interval"]))


def coincident_peak(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """National coincident peak hour per run and year, and the annual total.

    Regions and outputs are summed for each hour first, then the maximum is
    taken: the peak of the sum, not the sum of regional peaks.
    """
    return peak_with_hour(_national_hourly(spark, root, cells=cells), ["model_run", "timestep"], "total",
                          "interval", "peak", "peak_hour").withColumnRenamed("_sum", "annual") \
        .select("model_run", "timestep", "peak", "peak_hour", "annual")


COINCIDENT_PEAK_SQL = with_ctes(CLEAN_CELLS_CTE, NATIONAL_HOURLY_CTE) + """
SELECT model_run, timestep, max(total) AS peak,
       arg_max("interval", (total, -"interval")) FILTER (WHERE total IS NOT NULL) AS peak_hour,
       sum(total) AS annual
FROM national_hourly GROUP BY ALL"""


def regional_peak_and_total(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Each district's own peak hour and annual total, and its load factor."""
    c = _demand_cells(spark, root, cells=cells).where(F.col("interval_dim") == "hourly")
    hourly = c.groupBy("model_run", "timestep", "region", "interval").agg(F.sum("value").alias("v"))
    out = hourly.groupBy("model_run", "timestep", "region").agg(
        F.max("v").alias("peak"), F.sum("v").alias("annual"))
    return out.withColumn("load_factor", F.try_divide(F.col("annual"),
                                                      F.when(F.col("peak") != 0, F.col("peak") * 8760)))


REGIONAL_PEAK_AND_TOTAL_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, h AS (SELECT model_run, timestep, region, "interval", sum(value) AS v FROM clean_cells
        WHERE model = 'energy_demand' AND interval_dim = 'hourly' GROUP BY ALL)
SELECT model_run, timestep, region, max(v) AS peak, sum(v) AS annual,
       sum(v) / nullif(max(v) * 8760, 0) AS load_factor
FROM h GROUP BY ALL"""


def daily_and_weekly_demand(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Daily national demand and Monday-to-Sunday weekly maxima of it."""
    hourly = _national_hourly(spark, root, cells=cells)
    daily = (hourly.withColumn("label", hour_date("timestep", "interval"))
             .groupBy("model_run", "timestep", "label").agg(F.sum("total").alias("value")))
    weekly = (daily.groupBy("model_run", "timestep", week_ending_sunday("label").alias("label"))
              .agg(F.max("value").alias("value")))
    return (daily.select("model_run", "timestep", F.lit("day").alias("kind"), "label", "value")
            .unionByName(weekly.select("model_run", "timestep", F.lit("week").alias("kind"), "label", "value")))


DAILY_AND_WEEKLY_DEMAND_SQL = with_ctes(CLEAN_CELLS_CTE, NATIONAL_HOURLY_CTE) + """
, d AS (SELECT model_run, timestep,
               CAST(make_date(timestep, 1, 1) + CAST(floor(("interval" - 1) / 24) AS INT) AS DATE) AS label,
               sum(total) AS value
        FROM national_hourly GROUP BY ALL)
SELECT model_run, timestep, 'day' AS kind, label, value FROM d
UNION ALL
SELECT model_run, timestep, 'week' AS kind,
       CAST(label + CAST((7 - isodow(label)) % 7 AS INTEGER) AS DATE) AS label, max(value) AS value
FROM d GROUP BY model_run, timestep, CAST(label + CAST((7 - isodow(label)) % 7 AS INTEGER) AS DATE)"""


def peak_period(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Day of highest national demand and its hourly detail rows."""
    hourly = _national_hourly(spark, root, cells=cells).withColumn(
        "day", F.floor((F.col("interval") - 1) / 24).cast("int") + 1)
    daily = hourly.groupBy("model_run", "timestep", "day").agg(exact_sum("total").alias("day_total"))
    peak = peak_with_hour(daily, ["model_run", "timestep"], "day_total", "day", "day_total", "peak_day")
    detail = hourly.join(peak.select("model_run", "timestep", F.col("peak_day").alias("day"), "day_total"),
                         ["model_run", "timestep", "day"])
    return detail.select("model_run", "timestep", F.col("day").alias("peak_day"), "day_total",
                         "interval", F.col("total").alias("value"))


PEAK_PERIOD_SQL = with_ctes(CLEAN_CELLS_CTE, NATIONAL_HOURLY_CTE) + """
, h AS (SELECT *, CAST(floor(("interval" - 1) / 24) AS INT) + 1 AS day FROM national_hourly)
, d AS (SELECT model_run, timestep, day, CAST(sum(CAST(total AS DECIMAL(38,18))) AS DOUBLE) AS day_total
        FROM h GROUP BY ALL)
, p AS (SELECT model_run, timestep, arg_max(day, (day_total, -day)) AS day, max(day_total) AS day_total
        FROM d WHERE day_total IS NOT NULL GROUP BY ALL)
SELECT h.model_run, h.timestep, p.day AS peak_day, p.day_total, h."interval", h.total AS value
FROM h JOIN p USING (model_run, timestep, day)"""


def cooling_water(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Cooling water use of thermal generation in megalitres.

    Each seasonal-week value is GW held for one hour, so MWh = value * 1000.
    """
    c = inputs.cells(spark, root, cells=cells).where(F.col("output_name").isin("elec_gen_ccgt", "elec_gen_nuclear"))
    return (c.groupBy("model_run", "timestep", "region")
            .agg(F.sum(F.col("value") * 1000 * COOLING_ML_PER_MWH).alias("megalitres")))


COOLING_WATER_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, timestep, region, sum(value * 1000 * 150e-6) AS megalitres
FROM clean_cells WHERE output_name IN ('elec_gen_ccgt', 'elec_gen_nuclear') GROUP BY ALL"""


def hour_of_day_profile(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Average-day EV demand by named hour, summed over districts, sorted."""
    c = inputs.cells(spark, root, cells=cells).where(
        (F.col("output_name") == "ev_electricity") & (F.col("interval_dim") == "annual_day_hours"))
    out = (c.groupBy("model_run", "timestep", (F.col("interval") - 1).alias("hour"))
           .agg(F.sum("value").alias("value")))
    return (out.select("model_run", "timestep", "hour", hour_name("hour").alias("hour_name"), "value")
            .orderBy("model_run", "timestep", "hour"))


HOUR_OF_DAY_PROFILE_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, timestep, CAST("interval" - 1 AS INTEGER) AS hour,
       ['MIDNIGHT', 'ONEAM', 'TWOAM', 'THREEAM', 'FOURAM', 'FIVEAM', 'SIXAM', 'SEVENAM', 'EIGHTAM', 'NINEAM',
        'TENAM', 'ELEVENAM', 'NOON', 'ONEPM', 'TWOPM', 'THREEPM', 'FOURPM', 'FIVEPM', 'SIXPM', 'SEVENPM',
        'EIGHTPM', 'NINEPM', 'TENPM', 'ELEVENPM']["interval"] AS hour_name,
       sum(value) AS value
FROM clean_cells WHERE output_name = 'ev_electricity' AND interval_dim = 'annual_day_hours'
GROUP BY model_run, timestep, "interval"
"""


def normalise_units(spark: SparkSession, root: str) -> DataFrame:
    """Raw result rows rescaled to one target unit per quantity.

    Rows whose unit has no factor are left out and written to a table of
    rejects.
    """
    good, rejects = convert_units(_unit_rows(spark, root))
    rejects.write.parquet(job_dir(spark, "unknown_units"))
    return good


def _unit_rows(spark, root) -> DataFrame:
    raw = inputs.table(spark, root, "result_values")
    return raw.select("model_run", "output_name", "timestep", F.trim("region").alias("region"),
                      "interval_dim", "interval", "value", "unit", "written_at")


NORMALISE_UNITS_SQL = """
WITH f(unit, target, factor) AS (VALUES ('GWh', 'MWh', 1000.0), ('MWh', 'MWh', 1.0), ('kWh', 'MWh', 0.001),
  ('GW', 'MW', 1000.0), ('MW', 'MW', 1.0), ('Ml', 'Ml', 1.0), ('percentage', 'percentage', 1.0),
  ('£million', '£million', 1.0), ('tCO2', 'tCO2', 1.0))
SELECT r.model_run, r.output_name, r.timestep, trim(r.region) AS region, r.interval_dim, r."interval",
       r.value * f.factor AS value, f.target AS unit, r.written_at
FROM result_values r JOIN f ON r.unit = f.unit"""


def ensemble_peak_quantiles(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Approximate quantiles of the national peak across each ensemble.

    Quantiles use Spark's mergeable percentile sketch, so no group of runs is
    gathered in one place; the rank error is bounded by the sketch accuracy.
    """
    peaks = coincident_peak(spark, root, cells=cells)
    runs = inputs.runs(spark, root).select("model_run", "sos_model")
    qs = [0.1, 0.5, 0.9]
    agg = (peaks.join(runs, "model_run").groupBy("sos_model", "timestep")
           .agg(F.count(F.lit(1)).alias("runs"),
                F.percentile_approx("peak", qs, 10000).alias("_p")))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_p").alias("peak_q"))
    return (agg.select("sos_model", "timestep", "runs", F.inline(zipped))
            .select("sos_model", "timestep", "q", "runs", "peak_q"))


def fuel_cost_of_demand(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Annual cost of residential electricity demand at the run's price."""
    from infrascope.sources.scenarios import variable_series
    demand = (inputs.cells(spark, root, cells=cells).where(F.col("output_name") == "residential_electricity")
              .groupBy("model_run", "timestep", "region").agg(F.sum("value").alias("demand_gwh")))
    prices = (variable_series(inputs.table(spark, root, "scenario_values"), "fuel_price_electricity")
              .where(F.col("region").isNull()).select("variant", "timestep", F.col("value").alias("price")))
    runs = inputs.runs(spark, root).select("model_run", F.col("fuel_price_variant").alias("variant"))
    j = demand.join(runs, "model_run", "left").join(prices, ["variant", "timestep"], "left")
    return j.select("model_run", "timestep", "region", "demand_gwh", "price",
                    (F.col("demand_gwh") * 1000 * F.col("price")).alias("cost"))


FUEL_COST_OF_DEMAND_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
, d AS (SELECT model_run, timestep, region, sum(value) AS demand_gwh FROM clean_cells
        WHERE output_name = 'residential_electricity' GROUP BY ALL)
, p AS (SELECT variant, timestep, avg(value) AS price FROM (
          SELECT DISTINCT scenario, variant, variable, timestep, region_dim, region,
                 CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit FROM scenario_values)
        WHERE variable = 'fuel_price_electricity' AND region IS NULL GROUP BY ALL)
SELECT d.model_run, d.timestep, d.region, d.demand_gwh, p.price, d.demand_gwh * 1000 * p.price AS cost
FROM d LEFT JOIN latest_runs r USING (model_run)
LEFT JOIN p ON p.variant = r.scenarios['fuel_price'] AND p.timestep = d.timestep"""


def energy_coupling_chain(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """The demand-to-supply coupling over every run and year in one plan.

    Hourly district demand is corrected by fuel, combined into electricity
    and gas totals, moved to energy hubs by link weights and to seasonal-week
    means, converted from GWh per hour to MW, and gas is then spread from hubs
    onto gas nodes. Rows: ``(model_run, timestep, output_name, region_dim,
    region, member, value, complete)`` with electricity at hubs and gas at gas
    nodes. ``complete`` is false where an hour of a district that went into the
    value lacked one of the demand outputs to combine.

    The hub table (hubs x 672 members per run, year and output) is
    checkpointed once: three branches read it, and without it each would
    recompute the chain from the result cells.
    """
    cells = _demand_cells(spark, root, cells=cells).where(F.col("interval_dim") == "hourly")
    corrected = apply_correction_factors(cells)
    combined = combine_variables(corrected, COMBINED_OUTPUTS,
                                 keys=["model_run", "timestep", "region", "interval"])
    hubs = regions_and_hours_to_seasonal_week(
        combined, _hub_weights(spark, root), keys=["model_run", "timestep", "output_name"],
        scale=1000.0, complete="complete")
    shared_dir(spark)
    hubs = hubs.checkpoint(eager=True)
    elec = hubs.where(F.col("output_name") == "elec_total").select(
        "model_run", "timestep", "output_name", F.lit("energy_hub").alias("region_dim"),
        F.col("hub").alias("region"), "member", "value", "complete")
    gas_hubs = hubs.where(F.col("output_name") == "gas_total").withColumn("region", F.upper("hub"))
    nodes = (inputs.table(spark, root, "region_members").where(F.col("region_dim") == "gas_node")
             .select(F.col("region_code").alias("gas_node")))
    gas = remap_to_gas_nodes(gas_hubs, _gas_shares(spark, root), nodes,
                             ["model_run", "timestep", "output_name", "member"], complete="complete").select(
        "model_run", "timestep", "output_name", F.lit("gas_node").alias("region_dim"),
        F.col("gas_node").alias("region"), "member", "value", "complete")
    return elec.unionByName(gas)


def parse_output_names(spark: SparkSession, root: str) -> DataFrame:
    """Energy demand output names split into sector, fuel and end use."""
    names = (inputs.table(spark, root, "result_values").where(F.col("model") == "energy_demand")
             .select("output_name").distinct())
    parts = F.split("output_name", "_")
    rest = F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0)))
    return names.select("output_name", F.element_at(parts, 1).alias("sector"),
                        F.element_at(parts, 2).alias("fuel"),
                        F.when(F.size(rest) > 0, F.array_join(rest, "_")).alias("end_use"))


PARSE_OUTPUT_NAMES_SQL = """
WITH n AS (SELECT DISTINCT output_name, string_split(output_name, '_') AS p FROM result_values
           WHERE model = 'energy_demand')
SELECT output_name, p[1] AS sector, p[2] AS fuel,
       CASE WHEN len(p) > 2 THEN array_to_string(p[3:], '_') END AS end_use FROM n"""


def demand_by_sector_fuel(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Annual energy demand per run and year by sector and fuel, the output
    names split as in :func:`parse_output_names` (a fixed handful of names,
    counted and broadcast)."""
    names = small(parse_output_names(spark, root))
    cells = inputs.cells(spark, root, cells=cells).where(F.col("model") == "energy_demand")
    totals = cells.groupBy("model_run", "timestep", "output_name").agg(F.sum("value").alias("value"))
    return (totals.join(names, "output_name")
            .groupBy("model_run", "timestep", "sector", "fuel")
            .agg(F.sum("value").alias("demand"), F.count(F.lit(1)).alias("outputs")))


DEMAND_BY_SECTOR_FUEL_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, n AS (SELECT DISTINCT output_name, string_split(output_name, '_') AS p FROM result_values
        WHERE model = 'energy_demand')
, t AS (SELECT model_run, timestep, output_name, sum(value) AS value FROM clean_cells
        WHERE model = 'energy_demand' GROUP BY ALL)
SELECT t.model_run, t.timestep, n.p[1] AS sector, n.p[2] AS fuel, sum(t.value) AS demand, count(*) AS outputs
FROM t JOIN n USING (output_name) GROUP BY ALL"""


ENERGY_COUPLING_CHAIN_SQL = with_ctes(CLEAN_CELLS_CTE, HUB_WEIGHTS_CTE) + f"""
, c AS (SELECT *, CASE WHEN contains(output_name, 'electricity') THEN 0.9
                       WHEN contains(output_name, 'gas') THEN 0.7 END AS f
        FROM clean_cells WHERE model = 'energy_demand' AND interval_dim = 'hourly')
, k AS (SELECT model_run, timestep, region, "interval", output_name, value / f AS value FROM c WHERE f IS NOT NULL)
, m(input, output) AS (VALUES
  ('residential_electricity', 'elec_total'), ('residential_electricity_heat_pump', 'elec_total'),
  ('service_electricity', 'elec_total'), ('industry_electricity', 'elec_total'),
  ('transport_electricity', 'elec_total'), ('residential_gas_boiler', 'gas_total'),
  ('service_gas_non_heating', 'gas_total'), ('industry_gas_district_chp', 'gas_total'))
, wanted AS (SELECT output, count(*) AS inputs FROM m GROUP BY output)
, comb AS (SELECT k.model_run, k.timestep, k.region, k."interval", m.output AS output_name, sum(k.value) AS value,
                  count(DISTINCT k.output_name) = any_value(wanted.inputs) AS complete
           FROM k JOIN m ON k.output_name = m.input JOIN wanted USING (output)
           GROUP BY k.model_run, k.timestep, k.region, k."interval", m.output)
, hw AS (SELECT comb.model_run, comb.timestep, comb.output_name, w.hub, comb."interval", comb.value * w.weight AS v,
                comb.complete
         FROM comb JOIN hub_weights w ON comb.region = w.region)
, hm AS (SELECT *, {_SEASONAL_MEMBER_SQL} AS member FROM hw)
, hubs AS (SELECT model_run, timestep, output_name, hub, member,
                  coalesce(sum(v), 0) * 1000 / CASE WHEN member <= 24 THEN 14 ELSE 13 END AS value,
                  bool_and(complete) AS complete
           FROM hm GROUP BY model_run, timestep, output_name, hub, member)
, shares AS (SELECT upper(trim(src_code)) AS hub, dst_code AS gas_node, arg_max(weight, line_no) AS weight
             FROM region_links WHERE link_kind = 'energy_hub_to_gas_node' AND weight IS NOT NULL GROUP BY ALL)
, gas AS (SELECT * FROM hubs WHERE output_name = 'gas_total')
, spread AS (SELECT g.model_run, g.timestep, g.output_name, g.member, s.gas_node, sum(g.value * s.weight) AS value,
                    bool_and(g.complete) AS complete
             FROM gas g JOIN shares s ON upper(g.hub) = s.hub GROUP BY ALL)
, grid AS (SELECT DISTINCT g.model_run, g.timestep, g.output_name, g.member, n.region_code AS gas_node
           FROM gas g, (SELECT DISTINCT region_code FROM region_members WHERE region_dim = 'gas_node') n)
SELECT model_run, timestep, output_name, 'energy_hub' AS region_dim, hub AS region, CAST(member AS INTEGER) AS member,
       value, complete
FROM hubs WHERE output_name = 'elec_total'
UNION ALL
SELECT g.model_run, g.timestep, g.output_name, 'gas_node', g.gas_node, CAST(g.member AS INTEGER),
       CASE WHEN s.gas_node IS NULL THEN 0.0 ELSE s.value END, coalesce(s.complete, true)
FROM grid g LEFT JOIN spread s USING (model_run, timestep, output_name, member, gas_node)"""
