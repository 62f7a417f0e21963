"""Checks on raw result rows: a violations table and a quarantine split.

Every check is computed from per-cell aggregates (grouped on the cell key,
so partial aggregation keeps the shuffle small) and small dimension lookups;
nothing is collected. A clean cell yields no violation row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infrascope.functions.calendars import CALENDAR_LENGTHS
from infrascope.operators.joins import small
from infrascope.sources.results import CELL_KEYS, canonical_region, normalise_rows

CHECKS = ["duplicate_row", "rewritten", "null_value", "negative_value", "unknown_region", "bad_interval",
          "untimed_year"]


def cell_violations(raw: DataFrame, members: DataFrame, run_years: DataFrame) -> DataFrame:
    """One row per (check, cell) with a problem, and ``n``, the cell's raw
    row count.

    ``members`` holds ``(region_dim, region)`` in canonical form and
    ``run_years`` holds ``(model_run, timestep)`` of each run's current
    definition. The rows are hash-partitioned once on the cell key; every
    later grouping (whole rows, cell and decision, cell) contains that key,
    so all of them and the joins between them run without another shuffle.
    """
    rows = (raw.withColumn("_raw_region", F.col("region"))
            .withColumn("region", canonical_region("region"))
            .repartition(*CELL_KEYS))
    exact = (rows.groupBy(*CELL_KEYS, "_raw_region", "decision", "value", "unit", "written_at")
             .agg(F.count(F.lit(1)).alias("_c")))
    clean_value = F.when(~F.isnan("value"), F.col("value"))
    per_decision = exact.groupBy(*CELL_KEYS, "decision").agg(
        F.sum("_c").alias("_n"), F.max(F.col("_c") > 1).alias("_dup"),
        F.count_distinct("written_at").alias("_w"),
        F.max(F.struct("written_at", clean_value.alias("value"), "unit")).alias("_last"))
    per_cell = per_decision.groupBy(*CELL_KEYS).agg(
        F.sum("_n").alias("n"), F.max("_dup").alias("_dup"),
        F.max(F.struct("decision", "_w", "_last")).alias("_top"))
    lengths = F.create_map(*[F.lit(x) for kv in CALENDAR_LENGTHS.items() for x in kv])[F.col("interval_dim")]
    known = small(members.select("region_dim", "region").distinct().withColumn("_known", F.lit(True)))
    timed = small(run_years.select("model_run", "timestep").distinct().withColumn("_timed", F.lit(True)))
    j = (per_cell.join(known, ["region_dim", "region"], "left").join(timed, ["model_run", "timestep"], "left"))
    value = F.col("_top._last.value")
    flags = F.array(
        F.when(F.col("_dup"), F.lit("duplicate_row")),
        F.when(F.col("_top._w") > 1, F.lit("rewritten")),
        F.when(value.isNull(), F.lit("null_value")),
        F.when(value < 0, F.lit("negative_value")),
        F.when(F.col("_known").isNull(), F.lit("unknown_region")),
        F.when(lengths.isNull() | ~F.col("interval").between(1, lengths), F.lit("bad_interval")),
        F.when(F.col("_timed").isNull(), F.lit("untimed_year")))
    return (j.select(F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("check"), *CELL_KEYS, "n")
            .select("check", *CELL_KEYS, F.col("n").cast("long")))


def quarantine(raw: DataFrame, violations: DataFrame, checks: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)`` raw rows: rows of cells failing any of
    ``checks`` (default: every check) go to quarantine.

    Stored violations are many times larger in memory than their files, so
    they are sorted and merged with the rows and never sent to the driver."""
    v = violations if checks is None else violations.where(F.col("check").isin(checks))
    bad = v.select(*CELL_KEYS).distinct().hint("merge")
    rows = normalise_rows(raw)
    return rows.join(bad, CELL_KEYS, "left_anti"), rows.join(bad, CELL_KEYS, "left_semi")
