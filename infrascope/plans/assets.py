"""Asset register jobs: routing, generators, retirements, stations, lifetimes,
capacities, costs and budgets.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a DataFrame. Jobs with an exact plain-SQL statement
of their result keep it here as ``<JOB>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infrascope.operators import assets as A
from infrascope.operators.joins import small
from infrascope.operators.ordering import prefix_within, ranked_running_sum
from infrascope.plans import inputs
from infrascope.plans.sql_common import LATEST_RUNS_CTE, with_ctes
from infrascope.session import job_dir
from infrascope.sources.tables import written

# Distinct asset records (one per name) as a SQL fragment.
RECORDS_CTE = """
records AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY name) AS rn FROM assets) WHERE rn = 1),
live AS (SELECT * FROM records WHERE NOT ends_with(name, '_retire'))"""

MW_SQL = "CASE WHEN {c}.unit = 'GW' THEN {c}.value * 1000 ELSE {c}.value END"


def _assets(spark, root) -> DataFrame:
    return inputs.table(spark, root, "assets")


def route_assets(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct register record with its group, written as one table
    per group; unknown kinds are grouped as ``unknown``."""
    return written(A.route_assets(_assets(spark, root)), job_dir(spark, "routed_assets"), "group")


def unknown_asset_kinds(routed: DataFrame) -> DataFrame:
    """Asset kinds the register does not know, with their record counts."""
    return (routed.where(F.col("group") == "unknown")
            .groupBy("asset_kind").agg(F.count(F.lit(1)).alias("records")))


ROUTE_ASSETS_SQL = with_ctes(RECORDS_CTE) + """
SELECT name, asset_kind,
  CASE WHEN ends_with(name, '_retire') THEN 'retirement'
       WHEN asset_kind = 'generator' THEN 'generator' WHEN asset_kind = 'gas_store' THEN 'store'
       WHEN asset_kind = 'gas_terminal' THEN 'terminal' WHEN asset_kind IN ('wind', 'solar') THEN 'wind_solar'
       WHEN asset_kind = 'gas_pipe' THEN 'pipe' WHEN asset_kind = 'elec_line' THEN 'line'
       WHEN asset_kind = 'heat_tech' THEN 'heat' WHEN asset_kind = 'rail_station' THEN 'rail'
       WHEN asset_kind = 'road_expansion' THEN 'road' WHEN asset_kind = 'broadband_upgrade' THEN 'broadband'
       ELSE 'unknown' END AS "group"
FROM records"""


def normalise_generators(spark: SparkSession, root: str) -> DataFrame:
    """Generator records typed, unwrapped and connected, with a validity flag.
    The invalid ones are also written to a quarantine table."""
    generators = written(A.normalise_generators(_assets(spark, root)), job_dir(spark, "generators"), "valid")
    generators.where("NOT valid").write.parquet(job_dir(spark, "invalid_generators"))
    return generators


NORMALISE_GENERATORS_SQL = with_ctes(RECORDS_CTE) + f"""
, g AS (SELECT *, lower(trim(props['gen_type'])) AS t FROM live WHERE asset_kind = 'generator')
, c AS (SELECT *, CAST(CASE t WHEN 'ccgt' THEN 1 WHEN 'ocgt' THEN 2 WHEN 'coal' THEN 3 WHEN 'nuclear' THEN 4
          WHEN 'gas_chp' THEN 8 WHEN 'interconnector' THEN 11 WHEN 'pumped_storage' THEN 15
          ELSE CASE WHEN try_cast(t AS INTEGER) IN (1, 2, 3, 4, 8, 11, 15) THEN try_cast(t AS INTEGER) END
          END AS INTEGER) AS type_code FROM g)
SELECT name, type_code, {MW_SQL.format(c='capacity')} AS capacity_mw, capital_cost.value AS capital_cost,
       technical_lifetime.value AS lifetime,
       CASE WHEN sys_layer = 2 THEN location END AS hub,
       CASE WHEN sys_layer IS NULL OR sys_layer <> 2 THEN location END AS bus,
       CASE WHEN type_code IN (1, 8) THEN props['gas_node'] END AS gas_node,
       capacity.value IS NOT NULL AND capital_cost.value IS NOT NULL AND technical_lifetime.value IS NOT NULL
         AND location IS NOT NULL AND type_code IS NOT NULL AS valid
FROM c"""


def retire_assets(spark: SparkSession, root: str) -> DataFrame:
    """The register with every retired asset removed."""
    return A.retire_assets(_assets(spark, root)).select("name", "asset_kind", "sys_layer", "location")


RETIRE_ASSETS_SQL = with_ctes(RECORDS_CTE) + """
SELECT name, asset_kind, sys_layer, location FROM live
WHERE name NOT IN (SELECT left(name, length(name) - 7) FROM records WHERE ends_with(name, '_retire'))"""


def _usage(spark, root) -> DataFrame:
    return inputs.table(spark, root, "station_usage")


def station_register(spark: SparkSession, root: str) -> DataFrame:
    """Rail station assets from 2015 station usage: life 100, built 1975."""
    return A.station_register(_usage(spark, root))


STATION_REGISTER_SQL = """
SELECT nlc, min(name) AS name, arg_min(lad_code, name) AS lad_code, 100 AS lifetime, 1975 AS build_year
FROM (SELECT DISTINCT nlc, 'new' || replace(station_name, ' ', '') || '_' || CAST(nlc AS VARCHAR) || '_' || mode AS name,
             lad_code FROM station_usage WHERE year = 2015)
GROUP BY nlc"""


def station_base_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every station asset with its 2015 daily and yearly usage."""
    usage = _usage(spark, root)
    return A.station_base_demand(A.station_register(usage), usage)


STATION_BASE_DEMAND_SQL = """
WITH r AS (""" + STATION_REGISTER_SQL + """),
u AS (SELECT nlc, max(year_usage) AS year_usage, max(day_usage) AS day_usage FROM station_usage
      WHERE year = 2015 GROUP BY nlc)
SELECT r.nlc, r.name, CAST(u.year_usage AS BIGINT) AS year_usage, CAST(trunc(u.day_usage) AS BIGINT) AS day_usage,
       CASE WHEN r.build_year < 2015 THEN 'existing' ELSE 'planned' END AS status
FROM r LEFT JOIN u USING (nlc)"""


def station_demand_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean daily and yearly station usage per district and year."""
    u = _usage(spark, root)
    return (u.groupBy("year", "lad_code")
            .agg(F.count_distinct("nlc").alias("stations"),
                 F.sum("year_usage").alias("year_total"), F.avg("year_usage").alias("year_mean"),
                 F.sum("day_usage").alias("day_total"), F.avg("day_usage").alias("day_mean")))


STATION_DEMAND_BY_DISTRICT_SQL = """
SELECT year, lad_code, count(DISTINCT nlc) AS stations, CAST(sum(year_usage) AS BIGINT) AS year_total,
       avg(year_usage) AS year_mean, sum(day_usage) AS day_total, avg(day_usage) AS day_mean
FROM station_usage GROUP BY ALL"""


def asset_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """End year and existing-or-planned status of every planned asset."""
    return A.asset_lifespan(inputs.table(spark, root, "plans"), _assets(spark, root))


ASSET_LIFESPAN_SQL = with_ctes(RECORDS_CTE) + """
SELECT p.strategy, p.name, p.build_year, CAST(p.build_year + l.technical_lifetime.value AS INTEGER) AS end_year,
       CASE WHEN p.build_year < 2015 THEN 'existing' ELSE 'planned' END AS status
FROM (SELECT DISTINCT strategy, name, build_year FROM plans) p JOIN live l USING (name)"""


def _run_strategy_years(spark, root) -> DataFrame:
    return (inputs.runs(spark, root).where(F.col("strategy").isNotNull())
            .select("model_run", "strategy", F.explode("years").alias("timestep")))


def assets_in_service(spark: SparkSession, root: str) -> DataFrame:
    """Assets in force in each year of each run, from its strategy plan."""
    return A.assets_in_service(_run_strategy_years(spark, root), inputs.table(spark, root, "plans"),
                               _assets(spark, root))


ASSETS_IN_SERVICE_SQL = with_ctes(RECORDS_CTE, LATEST_RUNS_CTE) + """
, ry AS (SELECT DISTINCT model_run, strategy, unnest(timesteps) AS timestep FROM latest_runs)
, p AS (SELECT p.strategy, p.name, min(p.build_year) AS build_year, any_value(l.asset_kind) AS asset_kind,
               any_value(l.technical_lifetime.value) AS lifetime
        FROM (SELECT DISTINCT strategy, name, build_year FROM plans) p JOIN live l USING (name) GROUP BY ALL)
SELECT ry.model_run, ry.timestep, p.name, p.asset_kind, p.build_year
FROM ry JOIN p ON ry.strategy = p.strategy
WHERE ry.timestep IS NOT NULL AND p.build_year <= ry.timestep
  AND (p.lifetime IS NULL OR ry.timestep < p.build_year + p.lifetime)"""


def capacity_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Onshore wind, offshore wind and solar capacity per layer and location."""
    return A.capacity_by_location(_assets(spark, root))


CAPACITY_BY_LOCATION_SQL = with_ctes(RECORDS_CTE) + f"""
, r AS (SELECT sys_layer, location,
          CASE WHEN asset_kind = 'solar' THEN 'solar' WHEN props['subtype'] = 'offshore' THEN 'offshore'
               ELSE 'onshore' END AS type, {MW_SQL.format(c='capacity')} AS mw
        FROM live WHERE asset_kind IN ('wind', 'solar') AND capacity.value IS NOT NULL)
SELECT sys_layer, location, coalesce(sum(mw) FILTER (WHERE type = 'onshore'), 0) AS onshore,
       coalesce(sum(mw) FILTER (WHERE type = 'offshore'), 0) AS offshore,
       coalesce(sum(mw) FILTER (WHERE type = 'solar'), 0) AS solar
FROM r GROUP BY ALL"""


def levelised_cost(spark: SparkSession, root: str) -> DataFrame:
    """Capital recovery factor and levelised cost of every generator at a 7%
    rate and 0.8 capacity factor."""
    return A.levelised_cost(_assets(spark, root))


LEVELISED_COST_SQL = with_ctes(RECORDS_CTE) + f"""
, g AS (SELECT name, capital_cost.value AS c, technical_lifetime.value AS n, {MW_SQL.format(c='capacity')} AS mw
        FROM live WHERE asset_kind = 'generator')
, f AS (SELECT *, 0.07 * pow(1.07, n) / nullif(pow(1.07, n) - 1, 0) AS crf FROM g)
SELECT name, crf, c * crf / nullif(8760 * 0.8 * mw, 0) AS lcoe FROM f"""


def total_cost_of_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Ten-year discounted cost of each broadband upgrade."""
    return A.total_cost_of_ownership(_assets(spark, root))


TOTAL_COST_OF_OWNERSHIP_SQL = with_ctes(RECORDS_CTE) + """
SELECT name, capital_cost.value AS capital_cost,
       capital_cost.value + (SELECT sum(0.1 * capital_cost.value / pow(1.035, t)) FROM range(1, 11) r(t)) AS tco
FROM records WHERE asset_kind = 'broadband_upgrade'"""


def number_assets(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids within each asset kind in name order."""
    return A.number_assets(_assets(spark, root))


NUMBER_ASSETS_SQL = with_ctes(RECORDS_CTE) + """
SELECT asset_kind, name, row_number() OVER (PARTITION BY asset_kind ORDER BY name) AS asset_id FROM live"""


def remaining_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per run and year, spend on assets of its plan built that year, and the
    budget left."""
    runs = inputs.runs(spark, root).select("model_run", "strategy", "budget", F.explode("years").alias("timestep"))
    planned = A.planned_assets(inputs.table(spark, root, "plans"), _assets(spark, root))
    spend = (planned.groupBy("strategy", F.col("build_year").alias("timestep"))
             .agg(F.sum("capital_cost.value").alias("spend")))
    j = runs.join(spend, ["strategy", "timestep"], "left")
    s = F.coalesce(F.col("spend"), F.lit(0.0))
    return j.select("model_run", "timestep", s.alias("spend"), (F.col("budget") - s).alias("remaining"))


REMAINING_BUDGET_SQL = with_ctes(RECORDS_CTE, LATEST_RUNS_CTE) + """
, ry AS (SELECT DISTINCT model_run, strategy, budget, unnest(timesteps) AS timestep FROM latest_runs)
, s AS (SELECT p.strategy, p.build_year AS timestep, sum(l.capital_cost.value) AS spend
        FROM (SELECT DISTINCT strategy, name, build_year FROM plans) p JOIN live l USING (name) GROUP BY ALL)
SELECT ry.model_run, ry.timestep, coalesce(s.spend, 0) AS spend, ry.budget - coalesce(s.spend, 0) AS remaining
FROM ry LEFT JOIN s ON ry.strategy = s.strategy AND ry.timestep = s.timestep WHERE ry.timestep IS NOT NULL"""


def choose_cheapest_first(spark: SparkSession, root: str) -> DataFrame:
    """Generators of each run's strategy plan bought in ascending capital cost
    while the running cost stays within the run's budget; a missing cost counts
    as infinite, so it ends the purchase. Runs without a budget buy nothing.

    All runs of a strategy buy from one list, so it is ranked once."""
    planned = A.planned_assets(inputs.table(spark, root, "plans"), _assets(spark, root))
    gens = (planned.where(F.col("asset_kind") == "generator")
            .select("strategy", "name", F.col("capital_cost.value").alias("capital_cost")).distinct())
    ranked = ranked_running_sum(
        gens, ["strategy"], [F.col("capital_cost").asc_nulls_last(), F.col("name")], value="capital_cost")
    runs = inputs.runs(spark, root).select("model_run", "strategy", "budget")
    kept = prefix_within(runs.join(ranked, "strategy"), ["model_run"], "budget")
    return kept.select("model_run", "name", "capital_cost", "rank", "cumulative")


CHOOSE_CHEAPEST_FIRST_SQL = with_ctes(RECORDS_CTE, LATEST_RUNS_CTE) + """
, o AS (SELECT DISTINCT r.model_run, r.budget, l.name, l.capital_cost.value AS capital_cost
        FROM latest_runs r JOIN (SELECT DISTINCT strategy, name, build_year FROM plans) p ON p.strategy = r.strategy
        JOIN live l ON l.name = p.name WHERE l.asset_kind = 'generator')
, k AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank,
               CAST(sum(CAST(capital_cost AS DECIMAL(38,18))) OVER w AS DOUBLE) AS cumulative,
               count(capital_cost) OVER w = count(*) OVER w AS known
        FROM o WINDOW w AS (PARTITION BY model_run ORDER BY capital_cost ASC NULLS LAST, name
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
, stop AS (SELECT model_run, min(rank) AS s FROM k WHERE NOT known OR cumulative > budget GROUP BY ALL)
SELECT k.model_run, k.name, k.capital_cost, k.rank, k.cumulative FROM k LEFT JOIN stop USING (model_run)
WHERE k.budget IS NOT NULL AND (stop.s IS NULL OR k.rank < stop.s)"""


def expand_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Planned capacity increments added to the gas terminals that they name.

    One row per terminal and year with increments, with all capacity added by
    then: ``base_mw``, ``added_mw``, ``increments`` and ``capacity_mw``. A
    terminal without increments has one row, without year. Increments of
    unknown size count as none, and those of unknown terminals are left out.
    """
    terminals = (_assets(spark, root).where((F.col("asset_kind") == "gas_terminal") & ~F.col("name").endswith("_retire"))
                 .groupBy("name").agg(F.min("location").alias("location"), F.max(A.quantity_in("capacity", "MW")).alias("base_mw")))
    yearly = (inputs.table(spark, root, "register_sources").where("source = 'terminal_increment'")
              .groupBy(F.col("label").alias("name"), "year").agg(F.sum("capacity").alias("mw"), F.count("capacity").alias("n")))
    so_far = Window.partitionBy("name").orderBy("year")
    j = terminals.join(yearly, "name", "left")
    added = F.coalesce(F.sum("mw").over(so_far), F.lit(0.0))
    return j.select("name", "location", "year", "base_mw", added.alias("added_mw"),
                    F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("increments"), (F.col("base_mw") + added).alias("capacity_mw"))


# Technologies and model years of the broadband coverage report.
COVERAGE_TECHNOLOGIES = ["fttp", "fttdp", "fttc"]
COVERAGE_YEARS = list(range(2015, 2051, 5))


def coverage_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy, year, district and technology, the planned broadband
    upgrades built in or before the year, and their share of all upgrades of
    that district and year; every district and technology is listed.

    Each upgrade counts towards the model years from its build year on (an
    explode over a handful of years, then a grouped count). The district list
    is a fixed dimension attached to each strategy as one array.
    """
    plans = inputs.table(spark, root, "plans")
    ups = (A.planned_assets(plans, _assets(spark, root)).where(F.col("asset_kind") == "broadband_upgrade")
           .select("strategy", F.col("location").alias("region"),
                   F.col("props")["technology"].alias("technology"), "build_year"))
    years = F.array(*[F.lit(y) for y in COVERAGE_YEARS])
    built = ups.select("strategy", "region", "technology",
                       F.explode(F.filter(years, lambda y: y >= F.col("build_year"))).alias("year"))
    counts = built.groupBy("strategy", "year", "region", "technology").agg(F.count(F.lit(1)).alias("count"))
    totals = built.groupBy("strategy", "year", "region").agg(F.count(F.lit(1)).alias("_all"))
    districts = (inputs.table(spark, root, "region_members").where(F.col("region_dim") == "lad_uk_2016")
                 .agg(F.array_sort(F.collect_set("region_code")).alias("_d")))
    grid = (plans.select("strategy").distinct().crossJoin(small(districts))
            .select("strategy", F.explode("_d").alias("region"))
            .withColumn("year", F.explode(years))
            .withColumn("technology", F.explode(F.array(*[F.lit(t) for t in COVERAGE_TECHNOLOGIES]))))
    j = (grid.join(counts, ["strategy", "year", "region", "technology"], "left")
         .join(totals, ["strategy", "year", "region"], "left"))
    n = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    share = F.coalesce(F.try_divide(n.cast("double"), F.col("_all").cast("double")), F.lit(0.0))
    return j.select("strategy", "year", "region", "technology", n.alias("count"), share.alias("share"))


COVERAGE_BY_REGION_SQL = with_ctes(RECORDS_CTE) + """
, up AS (SELECT p.strategy, l.location AS region, l.props['technology'] AS technology, p.build_year
         FROM (SELECT DISTINCT strategy, name, build_year FROM plans) p JOIN live l USING (name)
         WHERE l.asset_kind = 'broadband_upgrade')
, y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2015, 2051, 5))
, b AS (SELECT up.*, y.year FROM up JOIN y ON y.year >= up.build_year)
, c AS (SELECT strategy, year, region, technology, count(*) AS n FROM b GROUP BY ALL)
, t AS (SELECT strategy, year, region, count(*) AS n FROM b GROUP BY ALL)
, g AS (SELECT s.strategy, y.year, d.region, tech.technology
        FROM (SELECT DISTINCT strategy FROM plans) s, y,
             (SELECT DISTINCT region_code AS region FROM region_members WHERE region_dim = 'lad_uk_2016') d,
             (VALUES ('fttp'), ('fttdp'), ('fttc')) tech(technology))
SELECT g.strategy, g.year, g.region, g.technology, CAST(coalesce(c.n, 0) AS BIGINT) AS count,
       coalesce(coalesce(c.n, 0) / t.n, 0.0) AS share
FROM g LEFT JOIN c USING (strategy, year, region, technology) LEFT JOIN t USING (strategy, year, region)"""


def unknown_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Asset kinds the register has no group for, with their record counts."""
    return unknown_asset_kinds(A.route_assets(_assets(spark, root)))


UNKNOWN_KINDS_SQL = with_ctes(RECORDS_CTE) + """
SELECT asset_kind, count(*) AS records FROM records
WHERE NOT ends_with(name, '_retire') AND asset_kind NOT IN ('generator', 'gas_store', 'gas_terminal', 'wind', 'solar',
  'gas_pipe', 'elec_line', 'heat_tech', 'rail_station', 'road_expansion', 'broadband_upgrade')
GROUP BY ALL"""
