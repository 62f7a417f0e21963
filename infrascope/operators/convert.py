"""Resolution changes: regions by weights, hours to seasonal weeks, units.

Mapping tables (region links, shares, unit factors) are small, fixed
dimensions, so each conversion is a broadcast join followed by a grouped sum;
Spark adds the map-side partial sum itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infrascope.functions.calendars import seasonal_week_length, seasonal_week_of_hour
from infrascope.operators.joins import small
from infrascope.sources.results import canonical_region


def link_weights(region_links: DataFrame, kind: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Weights of one link kind: ``(src, dst, weight)``.

    Null weights are ignored; for a pair listed more than once the line read
    last (highest ``line_no``) counts. Source codes are put in canonical form
    so they match cleaned result regions; target codes are kept as listed.
    """
    links = region_links.where((F.col("link_kind") == kind) & F.col("weight").isNotNull())
    return (links.groupBy(canonical_region("src_code").alias(src), F.col("dst_code").alias(dst))
            .agg(F.max_by("weight", "line_no").alias("weight")))


def _all_complete(flag: str | None) -> list[Column]:
    """Whether all rows of a group are complete, if they say so."""
    return [F.bool_and(flag).alias(flag)] if flag else []


def convert_regions(df: DataFrame, weights: DataFrame, keys: list[str], region: str = "region",
                    target: str = "dst", value: str = "value", complete: str | None = None) -> DataFrame:
    """``out[target] = sum(in[region] * weight)`` over the rows of each target.

    ``weights`` has columns ``src``, ``dst`` and ``weight`` and is broadcast
    (it is bounded by the number of source members times their targets).
    Regions without weights drop; null values are skipped by the sum. Given the
    name of a flag in ``complete``, a target has it if all its rows have.
    """
    w = small(weights.withColumnRenamed("dst", target))
    joined = df.join(w, df[region] == w["src"])
    return (joined.groupBy(*keys, target)
            .agg(F.sum(F.col(value) * F.col("weight")).alias(value), *_all_complete(complete)))


def hours_to_seasonal_week(df: DataFrame, keys: list[str], hour: str = "interval",
                           value: str = "value", scale: float | Column = 1.0) -> DataFrame:
    """Hourly values to the 672-member seasonal-week calendar, as means.

    Each member's value is the sum of its hours divided by its length (14 or
    13 hours); absent or null hours count as zero. The member is a closed-form
    expression of the hour, so this is a single grouped sum with no join.
    """
    member = seasonal_week_of_hour(F.col(hour) - 1)
    summed = (df.groupBy(*keys, member.alias("member"))
              .agg(F.coalesce(F.sum(F.col(value) * scale), F.lit(0.0)).alias(value)))
    return summed.withColumn(value, F.col(value) / seasonal_week_length("member"))


def regions_and_hours_to_seasonal_week(df: DataFrame, weights: DataFrame, keys: list[str],
                                       region: str = "region", hour: str = "interval",
                                       value: str = "value", target: str = "hub",
                                       scale: float = 1.0, complete: str | None = None) -> DataFrame:
    """Regions by weights, then hours to seasonal-week means, in one pass.

    Both steps are linear, so the weighted sum over source regions and member
    hours is taken in a single grouped aggregate (one shuffle instead of two)
    and then divided by the member length. Absent hours count as zero. Given
    the name of a flag in ``complete``, a member has it if all its rows have.
    """
    w = small(weights.withColumnRenamed("dst", target))
    joined = df.join(w, df[region] == w["src"])
    member = seasonal_week_of_hour(F.col(hour) - 1)
    summed = (joined.groupBy(*keys, target, member.alias("member"))
              .agg(F.coalesce(F.sum(F.col(value) * F.col("weight")), F.lit(0.0)).alias(value), *_all_complete(complete)))
    return summed.withColumn(value, F.col(value) * scale / seasonal_week_length("member"))


# Factors that rescale result values to one target unit per quantity:
# (unit, target unit, factor). Units listed with factor 1 and themselves as
# target are kept unchanged.
UNIT_FACTORS = [
    ("GWh", "MWh", 1000.0),
    ("MWh", "MWh", 1.0),
    ("kWh", "MWh", 0.001),
    ("GW", "MW", 1000.0),
    ("MW", "MW", 1.0),
    ("Ml", "Ml", 1.0),
    ("percentage", "percentage", 1.0),
    ("£million", "£million", 1.0),
    ("tCO2", "tCO2", 1.0),
]


def _lit_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def convert_units(df: DataFrame, factors=UNIT_FACTORS, unit: str = "unit",
                  value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Rescale values to their quantity's target unit.

    Returns ``(converted, rejects)``: rows whose unit has no factor go to the
    rejects table untouched. The factor lookup is a literal map expression, so
    it stays inside generated code with no join.
    """
    factor = _lit_map([(u, f) for u, _, f in factors])[F.col(unit)]
    target = _lit_map([(u, t) for u, t, _ in factors])[F.col(unit)]
    tagged = df.withColumns({"_factor": factor, "_target": target})
    good = (tagged.where(F.col("_factor").isNotNull())
            .withColumns({value: F.col(value) * F.col("_factor"), unit: F.col("_target")})
            .drop("_factor", "_target"))
    rejects = tagged.where(F.col("_factor").isNull()).drop("_factor", "_target")
    return good, rejects


def hours_to_seasonal_week_total(df: DataFrame, keys: list[str], hour: str = "interval",
                                 value: str = "value") -> DataFrame:
    """Hourly values to seasonal-week members as sums (each hour counts
    whole in its member), so totals are conserved."""
    member = seasonal_week_of_hour(F.col(hour) - 1)
    return df.groupBy(*keys, member.alias("member")).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value))


def average_day_to_seasonal_week(df: DataFrame, keys: list[str], hour: str = "interval",
                                 value: str = "value") -> DataFrame:
    """Average-day values (24 members, hour of day ``interval - 1``) to the
    672 seasonal-week members as means by time overlap.

    Every seasonal-week member's hours share one hour of day (168 is a
    multiple of 24), so each member takes the value of that hour: the 24
    values are spread by an explode of the 28 members per hour, no join.
    """
    members = F.sequence(F.lit(0), F.lit(27))
    return (df.select(*keys, (F.col(hour) - 1).alias("_h"), value)
            .withColumn("_k", F.explode(members))
            .select(*keys, (F.col("_k") * 24 + F.col("_h") + 1).cast("int").alias("member"), value))


# Rescaling of gas energy flows to volumes: million cubic metres per GW held
# for an hour.
GW_PER_MCM = 10.901353


def gas_gw_to_mcm(df: DataFrame, value: str = "value", unit: str = "unit") -> DataFrame:
    """Gas flows in GW converted to million cubic metres (mcm)."""
    return df.withColumns({value: F.col(value) / GW_PER_MCM, unit: F.lit("mcm")})
