"""Shared inputs of the query jobs: raw tables and the clean cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from infrascope.operators.config import latest_run_config, resolve_run_config
from infrascope.sources.results import SLICE_KEYS, canonical_region, clean_cells, cleaning_tasks, normalise_rows
from infrascope.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Result rows with canonical regions and NaN as null, nothing dropped."""
    return normalise_rows(read_table(spark, root, "result_values"))


def cells(spark: SparkSession, root: str, cells: DataFrame | None = None, by: list[str] | None = None) -> DataFrame:
    """The clean cells: those given, or else derived from the raw result rows.

    Jobs that use result cells take them as an argument too. Given the stored
    table, they needn't clean the raw rows again, and their filters on runs,
    outputs and years skip whole folders. Cells derived here are dealt out
    ``by`` the given keys, so that grouping them by these and others needs no
    other shuffle.
    """
    if cells is not None:
        return cells
    raw = read_table(spark, root, "result_values")
    return clean_cells(raw, by, cleaning_tasks(raw))


def cells_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """The clean cells, each slice in one partition, ready to be written."""
    return cells(spark, root, by=SLICE_KEYS)


def runs(spark: SparkSession, root: str) -> DataFrame:
    """Current definition of every run, years resolved."""
    return resolve_run_config(read_table(spark, root, "run_config"))


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    return latest_run_config(read_table(spark, root, "run_config"))


def members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct region members with canonical codes, geometry left out.

    Member codes are trimmed and upper-cased, the form result cells carry
    after cleaning, so joins between cells and members match.
    """
    return (read_table(spark, root, "region_members")
            .select("region_dim", canonical_region("region_code").alias("region_code"), "region_name")
            .distinct())
