"""Aggregations over result cells: combined variables, totals and peaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def combine_variables(df: DataFrame, mapping: dict[str, list[str]], keys: list[str],
                      variable: str = "output_name", value: str = "value") -> DataFrame:
    """Cell-wise sum of several input variables into each combined variable.

    ``mapping`` maps each combined variable to its inputs. One row per
    combined variable and cell with at least one input row: ``value`` is the
    sum of the present non-null inputs, ``inputs_present`` the number of inputs
    with a row and ``complete`` whether all of them were present. The mapping
    is a literal array exploded in the plan (no join); an input may feed
    several combined variables.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("input"), F.lit(o).alias("output"), F.lit(len(ins)).alias("n"))
                      for o, ins in mapping.items() for i in ins])
    inputs = {i for ins in mapping.values() for i in ins}
    rows = (df.where(F.col(variable).isin(sorted(inputs)))
            .withColumn("_m", F.explode(F.filter(pairs, lambda p: p["input"] == F.col(variable)))))
    out = (rows.groupBy(*keys, F.col("_m.output").alias("_out"))
           .agg(F.sum(value).alias(value),
                F.count_distinct(variable).cast("int").alias("inputs_present"),
                F.max("_m.n").alias("_n")))
    return (out.withColumn("complete", F.col("inputs_present") == F.col("_n"))
            .drop("_n").withColumnRenamed("_out", variable))


# Exact sums are taken in this decimal type: every value is rounded once to
# 18 decimal places and the sum itself is exact, so equal totals compare
# equal whatever the order Spark adds the rows in. Peaks and ties are then
# decided on the true totals, not on float rounding noise.
EXACT_DECIMAL = "decimal(38,18)"


def exact_sum(col) -> Column:
    """Order-independent sum of a double column, returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_DECIMAL)).cast("double")


def national_hourly(cells: DataFrame, model: str = "energy_demand") -> DataFrame:
    """Hourly cells of ``model`` summed over regions and outputs.

    One row per ``(model_run, timestep, interval)`` with ``total``, summed
    exactly so that hours with equal demand tie exactly.
    """
    return (cells.where((F.col("model") == model) & (F.col("interval_dim") == "hourly"))
            .groupBy("model_run", "timestep", "interval").agg(exact_sum("value").alias("total")))


def peak_with_hour(df: DataFrame, keys: list[str], value: str, at: str, peak: str,
                   peak_at: str) -> DataFrame:
    """Largest ``value`` per group, where it occurs (earliest on ties) and the
    group sum (``_sum``). One aggregate pass over an ordered struct."""
    best = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), (-F.col(at)).alias("a"))))
    out = df.groupBy(*keys).agg(best.alias("_best"), F.sum(value).alias("_sum"))
    return out.select(*keys, F.col("_best.v").alias(peak), (-F.col("_best.a")).alias(peak_at), "_sum")
