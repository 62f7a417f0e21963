"""Model-run definitions: one current definition per run and its years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_run_config(run_config: DataFrame) -> DataFrame:
    """The latest saved definition of each run (by ``created_at``).

    A run saved again has several rows; ties on ``created_at`` are broken by
    description so the pick is deterministic. The table has one row per saved
    run definition, so the window partitions are tiny.
    """
    w = Window.partitionBy("model_run").orderBy(F.col("created_at").desc(), F.col("description").desc())
    return (run_config.withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def resolve_run_config(run_config: DataFrame) -> DataFrame:
    """Current definition per run with sorted distinct years and base year."""
    rc = latest_run_config(run_config)
    years = F.array_sort(F.array_distinct(F.filter("timesteps", lambda y: y.isNotNull())))
    return rc.select(
        "model_run", "sos_model",
        years.alias("years"),
        F.array_min(years).alias("base_year"),
        F.size(years).alias("n_years"),
        "strategy", "baseline_run", "budget",
        F.col("scenarios").getItem("population").alias("population_variant"),
        F.col("scenarios").getItem("fuel_price").alias("fuel_price_variant"),
        "narratives",
    )


def run_years(run_config: DataFrame) -> DataFrame:
    """``(model_run, timestep)`` for each distinct year of each current run."""
    rc = resolve_run_config(run_config)
    return rc.select("model_run", F.explode("years").alias("timestep"))


def previous_year_pairing(run_config: DataFrame) -> DataFrame:
    """Each run year with the previous listed year and the base year."""
    years = run_years(run_config)
    w = Window.partitionBy("model_run").orderBy("timestep")
    return years.select(
        "model_run", "timestep",
        F.lag("timestep").over(w).alias("previous"),
        F.min("timestep").over(Window.partitionBy("model_run")).alias("base_year"),
    ).withColumn("is_base", F.col("timestep") == F.col("base_year"))


def next_run_year(run_config: DataFrame) -> DataFrame:
    """Each run year with the next listed year (null for the last)."""
    years = run_years(run_config)
    w = Window.partitionBy("model_run").orderBy("timestep")
    return years.select("model_run", "timestep", F.lead("timestep").over(w).alias("next_year"))
