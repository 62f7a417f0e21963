"""Mobile networks: capacity of small areas from their masts, and demand against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.operators import sectors as S
from infrascope.plans import inputs
from infrascope.plans.geo import (
    DENSITY_BANDS, MOBILE_BUSY_SHARE, MOBILE_OVERBOOKING, MOBILE_PENETRATION, MOBILE_USER_MBPS, district_population)


def capacity_from_curve(spark: SparkSession, root: str) -> DataFrame:
    """Capacity of every area on each frequency its masts use, from their
    density. One row per bandwidth: those of a frequency are alternatives.
    Areas of unknown size and areas without masts have no rows."""
    areas = inputs.table(spark, root, "telecoms_areas").where("area_km2 > 0")
    masts = areas.select("area_code", "lad_code", "area_km2", S.density_class(F.col("population") / F.col("area_km2"), DENSITY_BANDS).alias("class"),
                         F.explode("masts").alias("m")).select("*", F.explode("m.frequencies").alias("frequency"))
    density = masts.groupBy("area_code", "lad_code", "class", "frequency", "area_km2").agg(
        F.count_distinct("m.site_id").alias("sites")).withColumn("density", F.col("sites") / F.col("area_km2"))
    part = F.split("name", "_")
    curves = inputs.table(spark, root, "lookup_values").where("lookup = 'capacity_curve'").select(
        part[0].alias("class"), part[1].cast("int").alias("frequency"), part[2].cast("int").alias("bandwidth"),
        F.col("at").alias("density"), F.col("value").alias("capacity"))
    return (S.interpolate_curves(density, curves, ["class", "frequency"], ["class", "frequency", "bandwidth"])
            .withColumnsRenamed({"density": "site_density", "capacity": "capacity_mbps_km2"}))


def demand_against_capacity(population: DataFrame, areas: DataFrame) -> DataFrame:
    """Demand, capacity and shortfall of each district, in Gbps, per population row.

    ``population`` has ``variant``, ``timestep``, ``region`` and ``population``;
    ``areas`` has ``region``, its own ``population`` and ``capacity_mbps``. A
    district's people live in its areas in proportion to these populations.
    Areas of unknown capacity get their share of people, but are left out of the
    sums. Spare capacity in one area doesn't serve another.
    """
    people = areas.groupBy("region").agg(F.sum("population").alias("_all"))
    shares = areas.where(F.col("capacity_mbps").isNotNull()).join(people, "region").select(
        "region", "capacity_mbps", F.try_divide(F.col("population"), F.when(F.col("_all") != 0, F.col("_all"))).alias("share"))
    rate = MOBILE_PENETRATION * MOBILE_BUSY_SHARE * MOBILE_USER_MBPS / MOBILE_OVERBOOKING
    found = population.join(shares, "region").withColumn("demand", F.col("population") * F.col("share") * rate)
    short = F.when(F.col("demand").isNotNull(), F.greatest(F.col("demand") - F.col("capacity_mbps"), F.lit(0.0)))
    return found.withColumn("short", short).groupBy("variant", "timestep", "region").agg(
        (F.sum("demand") / 1000).alias("demand_gbps"), (F.sum("capacity_mbps") / 1000).alias("capacity_gbps"),
        (F.sum("short") / 1000).alias("shortfall_gbps"), F.sum((F.col("short") > 0).cast("long")).alias("short_areas"))


def mobile_network_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Mobile data demand against network capacity per population scenario, year and district.

    An area's capacity is the sum over its frequencies, each on its best bandwidth.
    """
    best = (capacity_from_curve(spark, root).groupBy("area_code", "frequency").agg(F.max("capacity_mbps_km2").alias("c"))
            .groupBy("area_code").agg(F.sum("c").alias("total_capacity")))
    areas = inputs.table(spark, root, "telecoms_areas").join(best, "area_code", "left").select(
        F.col("lad_code").alias("region"), "population", (F.col("total_capacity") * F.col("area_km2")).alias("capacity_mbps"))
    return demand_against_capacity(district_population(spark, root), areas)
