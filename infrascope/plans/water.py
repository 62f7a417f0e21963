"""Risk of water shortage over an ensemble of simulated years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.operators.ordering import ranked_running_sum
from infrascope.operators.summarise import exact_sum
from infrascope.plans import inputs
from infrascope.plans.sql_common import CLEAN_CELLS_CTE, LATEST_RUNS_CTE, with_ctes


def longest_spell(days: Column) -> Column:
    """Most consecutive numbers in a sorted array of distinct ones."""
    state = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("length"), F.lit(0).alias("best"))

    def step(s: Column, day: Column) -> Column:
        length = F.when(s.last + 1 == day, s.length + 1).otherwise(1)
        return F.struct(day.alias("last"), length.alias("length"), F.greatest(s.best, length).alias("best"))

    return F.aggregate(days, state, step, lambda s: s.best)


def water_shortage_risk(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """All simulated years ranked by shortage per water demand variant and zone, with their return periods.

    A year's days are reduced to its total, its days of deficit and the longest
    spell of them. Equal totals are told apart by the spell.
    """
    variants = inputs.latest_runs(spark, root).select("model_run", F.col("scenarios")["water_demand"].alias("variant")).where("variant is not null")
    daily = inputs.cells(spark, root, cells=cells).where("interval_dim = 'daily' and output_name = 'water_supply_deficit' and value is not null")
    years = daily.groupBy("model_run", "timestep", "region").agg(
        exact_sum("value").alias("shortage"), F.array_sort(F.collect_set(F.when(F.col("value") > 0, F.col("interval")))).alias("days"))
    years = years.join(variants, "model_run").select(
        "variant", "region", "model_run", "timestep", "shortage", F.size("days").alias("deficit_days"), longest_spell(F.col("days")).alias("longest_spell"))
    group = ["variant", "region"]
    ranked = ranked_running_sum(years, group, [F.col("shortage").desc(), F.col("longest_spell").desc(), "model_run", "timestep"])
    size = years.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(size, group).withColumn("return_period", (F.col("n") + 1) / F.col("rank")).drop("n")


WATER_SHORTAGE_RISK_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
, d AS (SELECT l.scenarios['water_demand'] AS variant, c.region, c.model_run, c.timestep, c."interval", c.value FROM clean_cells c
        JOIN latest_runs l USING (model_run) WHERE c.interval_dim = 'daily' AND c.output_name = 'water_supply_deficit'
          AND c.value IS NOT NULL AND l.scenarios['water_demand'] IS NOT NULL)
, y AS (SELECT variant, region, model_run, timestep, CAST(sum(CAST(value AS DECIMAL(38,18))) AS DOUBLE) AS shortage,
               CAST(count(*) FILTER (WHERE value > 0) AS INTEGER) AS deficit_days FROM d GROUP BY ALL)
, g AS (SELECT *, "interval" - row_number() OVER (PARTITION BY region, model_run, timestep ORDER BY "interval") AS spell FROM d WHERE value > 0)
, s AS (SELECT region, model_run, timestep, max(n) AS longest FROM (
          SELECT region, model_run, timestep, spell, count(*) AS n FROM g GROUP BY ALL) GROUP BY ALL)
SELECT y.*, CAST(coalesce(s.longest, 0) AS INTEGER) AS longest_spell, CAST(row_number() OVER (PARTITION BY variant, region
         ORDER BY shortage DESC, coalesce(s.longest, 0) DESC, model_run, timestep) AS INTEGER) AS rank,
       (count(*) OVER (PARTITION BY variant, region) + 1) / rank AS return_period
FROM y LEFT JOIN s USING (region, model_run, timestep)"""
