"""Raw result rows to the clean cell table.

A result cell is one value of one output of one model run, year, region and
interval. Simulators write whole files per run, output and year; files may be
written again later (revised values), carry several decision iterations,
repeat rows, use lower-case or padded region codes, NaN for missing values,
and MWh where GWh is declared. The clean table holds one final value per cell.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infrascope.sources.tables import SCHEMAS

CELL_KEYS = [
    "model_run", "model", "output_name", "timestep",
    "region_dim", "region", "interval_dim", "interval",
]
SLICE_KEYS = ["model_run", "model", "output_name", "timestep"]
CLEAN_COLUMNS = CELL_KEYS + ["decision", "value", "unit", "written_at"]

# Units rescaled on ingest: (raw unit, canonical unit, factor).
INGEST_UNIT_FIXES = [("MWh", "GWh", 0.001)]


def canonical_region(col: str | Column = "region") -> Column:
    """Region code with surrounding white space removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def nan_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def normalise_rows(raw: DataFrame) -> DataFrame:
    """Row-level fixes that need no grouping: canonical region, NaN as null."""
    return raw.withColumns({"region": canonical_region("region"), "value": nan_to_null("value")})


# Rows that a task cleans on average, at most. It sorts them in memory, where a row takes about half a kilobyte.
ROWS_PER_TASK = 500_000


def cleaning_tasks(raw: DataFrame) -> int:
    """Number of tasks among which raw rows are dealt out to be cleaned.

    Rows that repeat their codes are many times larger in memory than in a
    shuffle, so a number chosen by shuffled bytes gives tasks too much.
    """
    return max(ceil(raw.count() / ROWS_PER_TASK), raw.sparkSession.sparkContext.defaultParallelism)


def clean_cells(raw: DataFrame, by: list[str] | None = None, tasks: int | None = None,
                before: Column | None = None) -> DataFrame:
    """One final row per cell.

    Per cell the highest decision iteration wins, then the latest write; exact
    repeats collapse. The choice is a single grouped ``max`` over an ordered
    struct, so it does not depend on input order. Rows are dealt out by cell
    before they are grouped: few cells repeat, so grouping them where they are
    read would sort whole files in memory and save next to nothing. The cell
    key is fine-grained, so a region holding many rows still spreads over many
    partitions. Cells that are to be written or grouped by some of their keys
    are dealt out ``by`` these instead, which saves another shuffle. The planner
    chooses the number of ``tasks`` unless it is given. Units listed in
    ``INGEST_UNIT_FIXES`` are rescaled after the choice.

    Given a time ``before`` which rows were written, each cell also gets what it
    would be from these alone: ``old_value``, and ``was_there`` if there are any.
    """
    rows = normalise_rows(raw).repartition(*([tasks] if tasks else []), *(by or CELL_KEYS))
    pick = F.struct("decision", "written_at", "value", "unit")
    old = [] if before is None else [F.max(F.when(F.col("written_at") < before, pick)).alias("_old")]
    picked = rows.groupBy(*CELL_KEYS).agg(F.max(pick).alias("_pick"), *old)
    value, unit = _canonical_unit("_pick")
    return picked.select(
        *CELL_KEYS,
        F.col("_pick.decision").alias("decision"),
        value.alias("value"),
        unit.alias("unit"),
        F.col("_pick.written_at").alias("written_at"),
        *([_canonical_unit("_old")[0].alias("old_value"), F.col("_old").isNotNull().alias("was_there")] if old else []),
    )


def _canonical_unit(pick: str) -> tuple[Column, Column]:
    """Value and unit of a chosen row, rescaled if its unit is in ``INGEST_UNIT_FIXES``."""
    value, unit = F.col(f"{pick}.value"), F.col(f"{pick}.unit")
    for src, dst, factor in INGEST_UNIT_FIXES:
        value = F.when(F.col(f"{pick}.unit") == src, F.col(f"{pick}.value") * factor).otherwise(value)
        unit = F.when(F.col(f"{pick}.unit") == src, F.lit(dst)).otherwise(unit)
    return value, unit


def clean_schema() -> T.StructType:
    """Schema of the clean cell table (partition columns included, so their
    types are declared rather than inferred from folder names)."""
    fields = {f.name: f for f in SCHEMAS["result_values"].fields}
    return T.StructType([fields[c] for c in CLEAN_COLUMNS])
