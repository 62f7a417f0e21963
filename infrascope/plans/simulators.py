"""Inputs of the transport and water simulators, written in the files they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.functions.calendars import day_of_365
from infrascope.operators.config import previous_year_pairing
from infrascope.operators.joins import small
from infrascope.plans import inputs
from infrascope.plans.calendar import CLOSING_STORAGE_STATE_SQL, closing_storage_state
from infrascope.plans.results import write_wide_files
from infrascope.plans.scenarios import SCENARIO_ROWS_CTE
from infrascope.plans.sql_common import CLEAN_CELLS_CTE, LATEST_RUNS_CTE, with_ctes
from infrascope.session import job_dir
from infrascope.sources.scenarios import variable_series


def beside_other_years(run_years: DataFrame, series: DataFrame, values: list[str]) -> DataFrame:
    """Each run year's values beside those of the previous and of the base year.

    ``run_years`` has ``model_run``, ``variant``, ``timestep``, ``previous`` and
    ``base_year``; ``series`` has ``variant``, ``region``, ``timestep`` and the
    ``values``. A series becomes one row with its years in a map, so that all
    three years are looked up in a single join.
    """
    at = series.groupBy("variant", "region").agg(*[F.map_from_entries(F.collect_list(F.struct("timestep", v))).alias(f"_{v}") for v in values])
    joined = run_years.join(at, "variant")
    years = {"": "timestep", "previous_": "previous", "base_": "base_year"}
    return joined.select("model_run", "timestep", "previous", "region", *[
        F.when(F.col(y).isNotNull(), F.try_element_at(f"_{v}", F.col(y))).alias(p + v) for v in values for p, y in years.items()])


def _write_years(rows: DataFrame, name: str, number: str, path: str) -> None:
    """A file per run and year: a line for the previous year, if any, and one for the year itself."""
    year = F.explode(F.array_compact(F.array(*[
        F.when(F.col(y).isNotNull(), F.struct(F.col(y).alias("year"), F.col(v).cast("double").alias("value")))
        for y, v in (("previous", f"previous_{name}"), ("timestep", name))])))
    long = rows.select("model_run", "timestep", "region", F.col("region").alias("position"), year.alias("y")).select("*", "y.*").drop("y")
    write_wide_files(long, path, ["model_run", "timestep"], ["year"], number=number)


def transport_simulator_inputs(spark: SparkSession, root: str) -> DataFrame:
    """District population and GVA per head of every run year, beside those of the
    previous and the base year. Also written as one wide file for each run and
    year, of population (whole numbers) and of GVA."""
    raw = inputs.table(spark, root, "scenario_values")
    population = variable_series(raw, "population", "lad_uk_2016").select(
        "variant", "region", "timestep", F.col("value").cast("long").alias("population"))
    gva = variable_series(raw, "gva_per_head", "lad_uk_2016").withColumnRenamed("value", "gva")
    districts = small(inputs.table(spark, root, "region_members").where("region_dim = 'lad_uk_2016'")
                      .select(F.col("region_code").alias("region")).distinct())
    series = population.join(gva, ["variant", "region", "timestep"], "full")
    runs = inputs.runs(spark, root).where("population_variant is not null").select("model_run", F.col("population_variant").alias("variant"))
    # Every district of every run, also where a variant has no values for it.
    listed = runs.select("variant").distinct().crossJoin(districts)
    series = listed.join(series, ["variant", "region"], "left").withColumn("timestep", F.coalesce("timestep", F.lit(-1)))
    years = previous_year_pairing(inputs.table(spark, root, "run_config")).join(runs, "model_run")
    found = beside_other_years(years, series, ["population", "gva"])
    shown = found.drop("previous")
    path = job_dir(spark, "transport_inputs")
    found.write.parquet(f"{path}/rows")
    found = spark.read.schema(found.schema).parquet(f"{path}/rows")
    _write_years(found, "population", "%.0f", f"{path}/population")
    _write_years(found, "gva", "%.15f", f"{path}/gva")
    return found.select(*shown.columns)


TRANSPORT_SIMULATOR_INPUTS_SQL = with_ctes(LATEST_RUNS_CTE, SCENARIO_ROWS_CTE) + """
, s AS (SELECT variable, variant, timestep, region, avg(value) AS value FROM sv
        WHERE region_dim = 'lad_uk_2016' AND variable IN ('population', 'gva_per_head') GROUP BY ALL)
, y AS (SELECT r.model_run, r.timestep, l.scenarios['population'] AS variant, lag(r.timestep) OVER w AS previous,
               min(r.timestep) OVER (PARTITION BY r.model_run) AS base
        FROM run_years r JOIN latest_runs l USING (model_run) WHERE r.timestep IS NOT NULL AND l.scenarios['population'] IS NOT NULL
        WINDOW w AS (PARTITION BY r.model_run ORDER BY r.timestep))
, d AS (SELECT DISTINCT region_code AS region FROM region_members WHERE region_dim = 'lad_uk_2016')
SELECT y.model_run, y.timestep, d.region, CAST(trunc(a.value) AS BIGINT) AS population, CAST(trunc(b.value) AS BIGINT) AS previous_population,
       CAST(trunc(c.value) AS BIGINT) AS base_population, e.value AS gva, f.value AS previous_gva, g.value AS base_gva
FROM y CROSS JOIN d
LEFT JOIN s a ON a.variable = 'population' AND a.variant = y.variant AND a.region = d.region AND a.timestep = y.timestep
LEFT JOIN s b ON b.variable = 'population' AND b.variant = y.variant AND b.region = d.region AND b.timestep = y.previous
LEFT JOIN s c ON c.variable = 'population' AND c.variant = y.variant AND c.region = d.region AND c.timestep = y.base
LEFT JOIN s e ON e.variable = 'gva_per_head' AND e.variant = y.variant AND e.region = d.region AND e.timestep = y.timestep
LEFT JOIN s f ON f.variable = 'gva_per_head' AND f.variant = y.variant AND f.region = d.region AND f.timestep = y.previous
LEFT JOIN s g ON g.variable = 'gva_per_head' AND g.variant = y.variant AND g.region = d.region AND g.timestep = y.base"""


def water_simulator_inputs(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Daily flows of every water zone for each run and year, and the storage that opens the year.

    The opening storage is what the run's year before left in the zone's
    reservoirs. Zones have the spelling of cleaned results. Written are a
    tab-separated flow file and a storage file for each run and year.
    """
    given = inputs.cells(spark, root, cells=cells)
    zones = inputs.members(spark, root).where("region_dim = 'water_zone'").select(F.col("region_code").alias("region")).distinct()
    listed = zones.agg(F.array_sort(F.collect_list("region")).alias("zones"))
    flows = given.where("interval_dim = 'daily' and output_name = 'abstraction'").select("model_run", "timestep", "interval", "region", "value")
    grid = (flows.select("model_run", "timestep").distinct().crossJoin(small(listed))
            .select("model_run", "timestep", F.posexplode("zones").alias("place", "region"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(365))).alias("interval")))
    opening = closing_storage_state(spark, root, cells=given).where("next_year is not null").select(
        "model_run", F.col("next_year").alias("timestep"), "region", F.col("closing").alias("opening"))
    day = day_of_365("interval")
    found = grid.join(flows, ["model_run", "timestep", "interval", "region"], "left").join(
        opening, ["model_run", "timestep", "region"], "left").select(
        "model_run", "timestep", "interval", "region", F.month(day).alias("month"), F.dayofmonth(day).alias("day_of_month"),
        (F.col("place") + 1).alias("position"), F.col("value").alias("flow"), "opening")
    path = job_dir(spark, "water_inputs")
    found.write.parquet(f"{path}/rows")
    found = spark.read.schema(found.schema).parquet(f"{path}/rows")
    write_wide_files(found.select("model_run", "timestep", F.col("timestep").alias("YEAR"), F.col("month").alias("MONTH"),
                                  F.col("day_of_month").alias("DAY"), "region", "position", F.col("flow").alias("value")),
                     f"{path}/flows", ["model_run", "timestep"], ["YEAR", "MONTH", "DAY"], separator="\t")
    (found.where("interval = 1").select("model_run", "timestep", "region", "opening").repartition("model_run", "timestep")
     .sortWithinPartitions("model_run", "timestep", "region").write.partitionBy("model_run", "timestep").option("header", True).csv(f"{path}/storage"))
    return found


WATER_SIMULATOR_INPUTS_SQL = with_ctes(CLEAN_CELLS_CTE) + ", o AS (" + CLOSING_STORAGE_STATE_SQL + """)
, z AS (SELECT region, CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS position FROM (
          SELECT DISTINCT upper(trim(region_code)) AS region FROM region_members WHERE region_dim = 'water_zone'))
, f AS (SELECT * FROM clean_cells WHERE interval_dim = 'daily' AND output_name = 'abstraction')
, g AS (SELECT k.model_run, k.timestep, CAST(d.range AS INTEGER) AS "interval", z.region, z.position, DATE '2001-01-01' + CAST(d.range - 1 AS INTEGER) AS dt
        FROM (SELECT DISTINCT model_run, timestep FROM f) k, range(1, 366) d, z)
SELECT g.model_run, g.timestep, g."interval", g.region, CAST(month(g.dt) AS INTEGER) AS month, CAST(day(g.dt) AS INTEGER) AS day_of_month,
       g.position, f.value AS flow, o.closing AS opening
FROM g LEFT JOIN f USING (model_run, timestep, "interval", region)
LEFT JOIN o ON o.model_run = g.model_run AND o.region = g.region AND o.next_year = g.timestep"""
