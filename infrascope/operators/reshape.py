"""Reshaping: subsets, dense grids, long-to-wide and wide-to-long.

Results are kept in long form (one row per cell); these operators convert to
and from the wide layouts simulators read and write, and fill the cells a
sparse result omits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infrascope.operators.joins import small


def _fail_when(df: DataFrame, bad, message: str) -> DataFrame:
    """Keep every row, but fail the job if ``bad`` holds on any of them.

    The check is a filter (not a projected column), so Catalyst cannot prune
    it away; it runs in the same pass as the rows it checks.
    """
    return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def subset_dimension(df: DataFrame, subset: DataFrame, known: DataFrame, col: str,
                     new_dim: str, dim_col: str = "region_dim") -> DataFrame:
    """Restrict ``df`` to the members in ``subset`` and rename its dimension.

    ``subset`` and ``known`` are one-column member lists of a fixed dimension
    (broadcast). A subset member that is not in ``known`` fails the job.
    """
    flagged = subset.join(known.withColumn("_known", F.lit(True)), col, "left")
    checked = _fail_when(flagged, F.col("_known").isNull(),
                         f"subset member not in the source dimension of {col}").select(col)
    return df.join(small(checked), col, "left_semi").withColumn(dim_col, F.lit(new_dim))


def missing_members(required: DataFrame, present: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``required`` with no match in ``present`` on ``keys``."""
    return required.join(present.select(*keys).distinct(), keys, "left_anti")


def densify_members(df: DataFrame, slice_keys: list[str], members: DataFrame, member_col: str,
                    interval_col: str, n_intervals: int, value_col: str = "value",
                    fill: float = 0.0) -> DataFrame:
    """Every member and interval ``1..n_intervals`` for each slice of ``df``.

    Absent cells get ``fill``; cells present with a null value stay null. A
    member outside ``members`` or an interval out of range fails the job.
    ``members`` is a fixed dimension: its list is gathered into one array row
    (bounded by the dimension size) and attached to each distinct slice, then
    exploded, so the grid is built per slice without a pairwise join.
    """
    known = members.select(member_col).distinct().withColumn("_known", F.lit(True))
    flagged = df.join(small(known), member_col, "left")
    checked = _fail_when(
        flagged,
        F.col("_known").isNull() | ~F.col(interval_col).between(1, n_intervals),
        f"{member_col} or {interval_col} outside the dimension").drop("_known")
    member_list = members.agg(F.array_sort(F.collect_set(member_col)).alias("_members"))
    grid = (df.select(*slice_keys).distinct()
            .crossJoin(small(member_list))
            .select(*slice_keys, F.explode("_members").alias(member_col))
            .withColumn(interval_col, F.explode(F.sequence(F.lit(1), F.lit(n_intervals)))))
    keys = slice_keys + [member_col, interval_col]
    present = checked.select(*keys, value_col).withColumn("_present", F.lit(True))
    out = grid.join(present, keys, "left")
    return out.select(*keys, F.when(F.col("_present"), F.col(value_col))
                      .otherwise(F.lit(fill)).alias(value_col))


def pivot_wide(df: DataFrame, index: list[str], dim: str, members: list, value: str = "value",
               how: str = "mean") -> DataFrame:
    """Long to wide: one column per member of ``dim``.

    ``how="mean"`` averages repeated keys (pivot-table behaviour); ``"sum"``
    adds them; ``"error"`` fails the job on a repeated key. The member list is
    always given, so no extra pass is needed to discover it.
    """
    g = df.where(F.col(dim).isin(members)).groupBy(*index).pivot(dim, members)
    if how == "mean":
        return g.agg(F.avg(value))
    if how == "sum":
        return g.agg(F.sum(value))
    if how == "error":
        counted = df.groupBy(*index, dim).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias(value))
        checked = _fail_when(counted, F.col("_n") > 1, "repeated key in pivot")
        return checked.groupBy(*index).pivot(dim, members).agg(F.first(value))
    raise ValueError(f"unknown duplicate handling {how!r}")


def melt_wide(df: DataFrame, ids: list[str], columns: list[str], dim: str,
              value: str = "value") -> DataFrame:
    """Wide to long: one row per id and column; null cells are kept."""
    return df.unpivot(ids, columns, dim, value)


def recode(df: DataFrame, col: str, mapping: dict, out: str | None = None, default: str | None = None,
           fail_unknown: bool = False) -> DataFrame:
    """Map the members of ``col`` to codes or groups.

    Unknown members get ``default`` (for example ``"Other"``), or fail the
    job when ``fail_unknown`` is set. The mapping is a literal map expression,
    evaluated in generated code with no join.
    """
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[F.col(col)]
    target = out or col
    if fail_unknown:
        checked = _fail_when(df, F.col(col).isNotNull() & lookup.isNull(), f"unknown member of {col}")
        return checked.withColumn(target, lookup)
    return df.withColumn(target, lookup if default is None else F.coalesce(lookup, F.lit(default)))
