"""Readers of the model's file formats into long tables.

* typed variable files (CSV or Parquet) read with a declared schema;
* result files stacked from a folder layout ``<run>/<model>/decision_<n>/
  output_<name>_timestep_<year>.<ext>``, where each file's columns are named
  after its region dimension, its interval dimension and its output;
* yearly JSON arrays of small-area population records;
* GeoJSON region files;
* asset record lists (CSV).

Paths come from the caller. Everything is one Spark scan per group of files
with the same layout; the file path is read from the scan's metadata column
and parsed with built-in expressions. Only file listings (names, not data)
are looked at on the driver.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_PATH = (r"([^/]+)/([^/]+)/decision_(\d+)/output_(.+)_timestep_(\d+)\.(?:parquet|csv)$")

# Names of the interval dimensions that result files use.
INTERVAL_DIMS = ["annual", "annual_day_hours", "daily", "hourly", "seasonal_week"]


def read_variable(spark: SparkSession, path: str, spec: T.StructType, fmt: str = "csv") -> DataFrame:
    """A long variable table with the declared dimension and value columns.
    CSV files have a header; values that do not parse as the declared type
    are null."""
    reader = spark.read.schema(spec)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def _any_of(names: list | None) -> str:
    """File pattern for one of ``names``, or for any name if there is no choice."""
    return "*" if not names else "{" + ",".join(re.sub(r"([][{}*?,\\])", r"\\\1", str(n)) for n in names) + "}"


def _list_files(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Files under ``root`` that match; folders that don't are not listed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def read_results(spark: SparkSession, root: str, fmt: str = "parquet", runs: list[str] | None = None,
                 outputs: list[str] | None = None, models: list[str] | None = None,
                 years: list[int] | None = None) -> DataFrame:
    """Result files under ``root`` stacked into raw result rows
    ``(model_run, model, decision, output_name, timestep, region_dim, region,
    interval_dim, interval, value)``.

    Run, model, decision, output and year come from each file's path. A file
    has three columns: the region (named after its dimension), the interval
    (named after its dimension, one of ``INTERVAL_DIMS``) and the value (named
    after the output). Files of one output may use different dimensions. They
    are read with one scan per output, then stacked. In Parquet files of such
    an output, a row without a region has no region dimension either.

    Given ``runs``, ``models``, ``outputs`` or ``years``, only their folders are
    listed and only their files are read.
    """
    pattern = re.compile(RESULT_PATH)
    groups: dict[str, list[str]] = {}
    for f in _list_files(spark, root, f"{_any_of(runs)}/{_any_of(models)}/decision_*/"
                                      f"output_{_any_of(outputs)}_timestep_{_any_of(years)}.{fmt}"):
        m = pattern.search(f)
        if m:
            groups.setdefault(m[4], []).append(f)
    if not groups:
        raise FileNotFoundError(f"no result files under {root}")
    read = _csv_cells if fmt == "csv" else _parquet_cells
    stacked = reduce(DataFrame.unionByName, [read(spark, paths, output) for output, paths in sorted(groups.items())])
    part = {name: F.regexp_extract("path", RESULT_PATH, k) for k, name in enumerate(
        ["model_run", "model", "decision", "output_name", "timestep"], 1)}
    return stacked.select(
        part["model_run"].alias("model_run"), part["model"].alias("model"),
        part["decision"].cast("int").alias("decision"), "output_name", part["timestep"].cast("int").alias("timestep"),
        "region_dim", "region", "interval_dim", F.col("interval").try_cast("int").alias("interval"),
        "value")


def _parquet_cells(spark: SparkSession, paths: list[str], output: str) -> DataFrame:
    """Cells of one output's Parquet files, each with the names of the columns it came from."""
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    intervals = [c for c in df.columns if c in INTERVAL_DIMS]
    regions = [c for c in df.columns if c not in INTERVAL_DIMS and c != output]

    def used(columns: list[str]) -> Column:
        if len(columns) == 1:
            return F.lit(columns[0])
        return F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns])

    return df.select(
        F.col("_metadata.file_path").alias("path"), F.lit(output).alias("output_name"),
        used(regions).alias("region_dim"), F.coalesce(*[F.col(c).cast("string") for c in regions]).alias("region"),
        used(intervals).alias("interval_dim"), F.coalesce(*[F.col(c).cast("string") for c in intervals]).alias("interval"),
        F.col(output).cast("double").alias("value"))


def _csv_cells(spark: SparkSession, paths: list[str], output: str) -> DataFrame:
    """Cells of one output's CSV files, each with the names in its own file's header."""
    lines = spark.read.schema("region string, interval string, value string").csv(paths).select(
        F.col("_metadata.file_path").alias("path"), "region", "interval", "value")
    heads = lines.where(F.col("value") == output).select(
        "path", F.col("region").alias("region_dim"), F.col("interval").alias("interval_dim"))
    return (lines.where(~F.col("value").eqNullSafe(F.lit(output))).join(heads, "path")
            .select("path", F.lit(output).alias("output_name"), "region_dim", "region", "interval_dim", "interval",
                    F.col("value").try_cast("double").alias("value")))


_POPULATION_RECORD = T.StructType([T.StructField("oa", T.StringType()),
                                   T.StructField("total_population", T.DoubleType()),
                                   T.StructField("year", T.DoubleType())])


def read_population_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Yearly JSON arrays of ``{oa, total_population, year}`` records as
    ``(oa, population, timestep)``; counts and years are cast to whole
    numbers (truncated)."""
    df = spark.read.option("multiLine", True).schema(_POPULATION_RECORD).json(paths)
    return df.select("oa", F.col("total_population").cast("long").alias("population"),
                     F.col("year").cast("int").alias("timestep"))


_GEOJSON = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType())]))])))])

_POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTI = T.ArrayType(_POLYGON)


def read_regions(spark: SparkSession, paths: str | list[str], region_dim: str, name_key: str = "name") -> DataFrame:
    """GeoJSON feature collections as region members ``(region_dim,
    region_code, properties, geometry)``; ``Polygon`` and ``MultiPolygon``
    coordinates become lists of polygons of rings of ``{x, y}`` points."""
    df = spark.read.option("multiLine", True).schema(_GEOJSON).json(paths)
    feats = df.select(F.explode("features").alias("f"))
    gtype, coords = F.col("f.geometry.type"), F.col("f.geometry.coordinates")
    polys = (F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
             .when(gtype == "MultiPolygon", F.from_json(coords, _MULTI)))
    geometry = F.transform(polys, lambda poly: F.transform(poly, lambda ring: F.transform(
        ring, lambda p: F.struct(F.element_at(p, 1).alias("x"), F.element_at(p, 2).alias("y")))))
    return feats.select(F.lit(region_dim).alias("region_dim"), F.col("f.properties")[name_key].alias("region_code"),
                        F.col("f.properties").alias("properties"), geometry.alias("geometry"))


def read_asset_records(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Asset record lists (CSV with a header) as a table of string columns:
    ``columns`` if given, null where a file lacks one, else all."""
    df = spark.read.option("header", True).csv(path)
    keep = columns or df.columns
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in keep])
