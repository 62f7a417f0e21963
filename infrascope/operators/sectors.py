"""Closed-form sector calculations as table operators: adoption gaps,
network capacity from lookup curves, rollout cost by density class, and the
one-to-one replacement of a simulator template column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infrascope.operators.joins import small


def adoption_gap(points: DataFrame, targets: DataFrame, keys: list[str], flag: str = "adopting") -> DataFrame:
    """Target adoption percentage less the percentage of distribution points
    flagged as adopting, per group of ``keys``.

    Points are counted, not the premises behind them. ``targets`` holds
    ``keys`` and ``target_pct``, and may hold several targets for a group, told
    apart by further columns. Rows: ``keys``, ``points``, ``adopting_pct``, the
    columns of ``targets`` and ``gap``.
    """
    share = (points.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("points"),
                  (100 * F.avg(F.col(flag).cast("int"))).alias("adopting_pct")))
    j = share.join(targets, keys, "left")
    return j.withColumn("gap", F.col("target_pct") - F.col("adopting_pct"))


def interpolate_curves(points: DataFrame, curves: DataFrame, join_keys: list[str], curve_keys: list[str],
                       x: str = "density", y: str = "capacity") -> DataFrame:
    """Linear interpolation of ``y`` at each point's ``x`` on every curve
    sharing the point's ``join_keys``, clamped to the end values outside a
    curve's range. One row per point and curve (``curve_keys``).

    Curves are small lookup tables (a few points per class, frequency and
    bandwidth). Each curve becomes its list of segments (consecutive points
    via ``lead``), with open-ended segments below the first and above the last
    point; the segments are joined to the points on ``join_keys`` (broadcast
    after a size check) and only the one segment holding ``x`` is kept.
    """
    w = Window.partitionBy(*curve_keys).orderBy("x0")
    c = curves.select(*curve_keys, F.col(x).alias("x0"), F.col(y).alias("y0"))
    seg = (c.withColumn("x1", F.lead("x0").over(w)).withColumn("y1", F.lead("y0").over(w))
           .withColumn("_first", F.row_number().over(w) == 1))
    inner = seg.where(F.col("x1").isNotNull()).select(*curve_keys, "x0", "y0", "x1", "y1")
    low = seg.where("_first").select(*curve_keys, F.lit(None).cast("double").alias("x0"), "y0",
                                     F.col("x0").alias("x1"), F.col("y0").alias("y1"))
    high = seg.where(F.col("x1").isNull()).select(*curve_keys, "x0", "y0", F.lit(None).cast("double").alias("x1"),
                                                  F.col("y0").alias("y1"))
    segments = small(inner.unionByName(low).unionByName(high))
    other = [k for k in curve_keys if k not in join_keys]
    j = points.join(segments, join_keys)
    px = F.col(x)
    holds = ((F.col("x0").isNull() | (px >= F.col("x0"))) & (F.col("x1").isNull() | (px < F.col("x1"))))
    t = F.try_divide(px - F.col("x0"), F.col("x1") - F.col("x0"))
    val = (F.when(F.col("x0").isNull(), F.col("y1")).when(F.col("x1").isNull(), F.col("y0"))
           .otherwise(F.col("y0") + t * (F.col("y1") - F.col("y0"))))
    return j.where(holds).select(*points.columns, *other, val.alias(y))


def replace_values(template: DataFrame, values: DataFrame, on: list[str], column: str) -> DataFrame:
    """Template rows with ``column`` replaced by the modelled value of the
    same key (inner join). Both sides must be unique on ``on``; a repeated
    key on either side fails the job. Repeats are found with grouped counts
    (reduced before the shuffle), so a much-repeated key is not gathered in
    one task."""
    def unique(df: DataFrame, side: str) -> DataFrame:
        repeated = (df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .select(*on, F.lit(True).alias("_rep")))
        checked = df.join(repeated, on, "left")
        return checked.where(F.when(F.col("_rep"), F.raise_error(
            F.lit(f"key repeated in the {side} of a one-to-one replacement"))).otherwise(F.lit(True))).drop("_rep")
    t = unique(template.drop(column), "template")
    v = unique(values.select(*on, F.col(column)), "values")
    return t.join(v, on).select(*template.columns)


def density_class(density: Column, bands: list[tuple[str, float]]) -> Column:
    """Class of a density by inclusive lower bounds, ``bands`` ascending."""
    out = None
    for name, low in reversed(bands):
        cond = density >= low
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def cost_by_geotype(cells: DataFrame, zone_keys: list[str], bands: list[tuple[str, float]],
                    cost_per_premises: DataFrame) -> DataFrame:
    """Rollout cost by density class: premises of the cells summed to zones,
    zones classed by premises per square kilometre, and premises priced by
    the class's cost per premises.

    ``cells`` has ``zone_keys``, ``premises`` and ``area_km2``;
    ``cost_per_premises`` has ``geotype`` and ``cost``. Rows per zone:
    ``premises``, ``area_km2``, ``density``, ``geotype``, ``cost``.
    """
    zones = cells.groupBy(*zone_keys).agg(F.sum("premises").alias("premises"),
                                          F.sum("area_km2").alias("area_km2"))
    density = F.try_divide(F.col("premises"), F.when(F.col("area_km2") != 0, F.col("area_km2")))
    zones = zones.withColumn("density", density).withColumn("geotype", density_class(F.col("density"), bands))
    prices = small(cost_per_premises.select("geotype", F.col("cost").alias("_unit")))
    j = zones.join(prices, "geotype", "left")
    return j.select(*zone_keys, "premises", "area_km2", "density", "geotype",
                    (F.col("premises") * F.col("_unit")).alias("cost"))
