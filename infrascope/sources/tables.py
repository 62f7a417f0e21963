"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (rather than inferring) keeps types stable
across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_QTY = T.StructType([T.StructField("value", _D), T.StructField("unit", _S)])
_POINT = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "result_values": _schema(
        ("model_run", _S), ("model", _S), ("decision", _I), ("output_name", _S), ("timestep", _I),
        ("region_dim", _S), ("region", _S), ("interval_dim", _S), ("interval", _I), ("value", _D),
        ("unit", _S), ("written_at", _TS)),
    "run_config": _schema(
        ("model_run", _S), ("sos_model", _S), ("timesteps", T.ArrayType(_I)),
        ("scenarios", T.MapType(_S, _S)), ("narratives", T.ArrayType(_S)), ("strategy", _S),
        ("baseline_run", _S), ("budget", _D), ("description", _S), ("created_at", _TS)),
    "scenario_values": _schema(
        ("scenario", _S), ("variant", _S), ("variable", _S), ("timestep", _I), ("region_dim", _S),
        ("region", _S), ("value", _D), ("unit", _S)),
    "region_members": _schema(
        ("region_dim", _S), ("region_code", _S), ("region_name", _S),
        ("geometry", T.ArrayType(T.ArrayType(T.ArrayType(_POINT))))),
    "region_links": _schema(
        ("line_no", _L), ("link_kind", _S), ("src_code", _S), ("dst_code", _S), ("weight", _D)),
    "interval_members": _schema(("calendar", _S), ("member", _S), ("intervals", _S)),
    "parameter_values": _schema(
        ("model", _S), ("parameter", _S), ("narrative", _S), ("region", _S), ("value", _D), ("unit", _S)),
    "assets": _schema(
        ("name", _S), ("asset_kind", _S), ("sys_layer", _I), ("location", _S), ("to_location", _S),
        ("capacity", _QTY), ("capital_cost", _QTY), ("technical_lifetime", _QTY),
        ("props", T.MapType(_S, _S))),
    "plans": _schema(("strategy", _S), ("name", _S), ("build_year", _I)),
    "candidates": _schema(
        ("model_run", _S), ("timestep", _I), ("site", _S), ("technology", _S),
        ("rollout_cost", _D), ("rollout_bcr", _D)),
    "station_usage": _schema(
        ("year", _I), ("nlc", _L), ("station_name", _S), ("mode", _S), ("year_usage", _L),
        ("day_usage", _D), ("run_days", _I), ("lad_code", _S), ("lad_name", _S), ("area", _S)),
    "report_files": _schema(("path", _S), ("body", _S), ("modified_at", _TS)),
    "register_sources": _schema(
        ("record_no", _L), ("source", _S), ("number", _L), ("label", _S), ("year", _I), ("retire_year", _I),
        ("sys_layer", _I), ("bus", _S), ("hub", _S), ("location", _S), ("to_location", _S), ("capacity", _D),
        ("onshore", _D), ("offshore", _D), ("solar", _D)),
    "telecoms_areas": _schema(
        ("area_code", _S), ("lad_code", _S), ("population", _L), ("area_km2", _D),
        ("masts", T.ArrayType(_schema(("site_id", _L), ("frequencies", T.ArrayType(_I))))),
        ("points", T.ArrayType(_schema(("premises", _I), ("adopting", T.BooleanType()))))),
    "grid_cells": _schema(("scenario", _S), ("cell_id", _L), ("zone", _S), ("premises", _I)),
    "lookup_values": _schema(
        ("lookup", _S), ("name", _S), ("at", _D), ("value", _D), ("company", _S), ("deployable_output", _D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def written(df: DataFrame, path: str, *by: str) -> DataFrame:
    """``df``, written to ``path`` with a folder for each value of ``by``, and read from there.

    What follows reads the files instead of computing the rows again.
    """
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
