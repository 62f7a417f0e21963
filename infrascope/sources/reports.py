"""Raw text files read as rows: water report CSVs, electric-vehicle hourly
report CSVs and road-asset properties files.

Each file is one row ``(path, body)``. Lines are split and parsed with
built-in string and array expressions, one file per row, so files parse in
parallel with no shuffle; the header is read from the file's own row, so no
join is needed to attach it to the data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infrascope.functions.calendars import HOUR_NAMES


def _lines(body: str | Column = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.transform(F.split(b, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))


def _cells(line: Column) -> Column:
    return F.split(line, ",")


def _to_double(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t != "", t.try_cast("double"))


def _cell_under(head, name: str):
    """The line's cell in the column called ``name``, null where the header has none."""
    return F.get("_cells", (F.array_position(head, name) - 1).cast("int"))


def parse_water_reports(files: DataFrame, prefix: str = "water_reports/") -> DataFrame:
    """Daily water report files to long rows ``(path, model_run, year, day,
    node, value)``.

    The first line describes the file and is skipped; the second is the
    header. Columns named replicate or year (any case) are not nodes; the
    year column gives ``year`` and the day column (``Day``, any case) gives
    ``day``. Every other column is a node named by its trimmed header text.
    Empty cells are null values; blank lines are ignored.
    """
    f = files.where(F.col("path").startswith(prefix)).select(
        "path", F.regexp_extract("path", "^" + prefix + "([^/]+)/", 1).alias("model_run"),
        _lines().alias("_lines"))
    f = f.withColumn("_head", F.transform(_cells(F.element_at("_lines", 2)), lambda h: F.trim(h)))
    rows = f.select("path", "model_run", "_head",
                    F.explode(F.slice("_lines", 3, F.greatest(F.size("_lines") - 2, F.lit(0)))).alias("_line"))
    rows = rows.where(F.trim("_line") != "").withColumn("_cells", _cells(F.col("_line")))
    low = F.transform("_head", lambda h: F.lower(h))
    year = _cell_under(low, "year").alias("_year")
    day = _cell_under(low, "day").alias("_day")
    pairs = F.filter(F.arrays_zip(F.col("_head").alias("node"), F.col("_cells").alias("cell")),
                     lambda p: ~F.lower(p["node"]).isin("replicate", "year", "day"))
    long = rows.select("path", "model_run", year, day, F.explode(pairs).alias("_p"))
    return long.select("path", "model_run", F.trim("_year").try_cast("int").alias("year"),
                       F.trim("_day").try_cast("int").alias("day"), F.col("_p.node").alias("node"),
                       _to_double(F.col("_p.cell")).alias("value"))


def melt_ev_reports(files: DataFrame, prefix: str = "ev_reports/") -> DataFrame:
    """Electric-vehicle hourly report files (``year, zone`` and one column per
    named hour) to long rows ``(path, year, zone, hour_name, hour, interval,
    value)``; the hour number follows the fixed order of hour names."""
    f = files.where(F.col("path").startswith(prefix)).select("path", _lines().alias("_lines"))
    f = f.withColumn("_head", F.transform(_cells(F.element_at("_lines", 1)), lambda h: F.trim(h)))
    rows = (f.select("path", "_head",
                     F.explode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_line"))
            .where(F.trim("_line") != "").withColumn("_cells", _cells(F.col("_line"))))
    low = F.transform("_head", lambda h: F.lower(h))
    year = _cell_under(low, "year")
    zone = _cell_under(low, "zone")
    names = F.array(*[F.lit(n) for n in HOUR_NAMES])
    pairs = F.filter(F.arrays_zip(F.col("_head").alias("name"), F.col("_cells").alias("cell")),
                     lambda p: F.array_contains(names, F.upper(p["name"])))
    long = rows.select("path", year.alias("_year"), zone.alias("_zone"), F.explode(pairs).alias("_p"))
    hour = (F.array_position(names, F.upper(F.col("_p.name"))) - 1).cast("int")
    return long.select("path", F.trim("_year").try_cast("int").alias("year"), F.trim("_zone").alias("zone"),
                       F.col("_p.name").alias("hour_name"), hour.alias("hour"), (hour + 1).alias("interval"),
                       _to_double(F.col("_p.cell")).alias("value"))


def parse_properties(files: DataFrame, prefix: str = "road_assets/", suffix: str = ".properties") -> DataFrame:
    """One ``key = value`` properties file per asset to one record per asset.

    Comment (``#``) and blank lines are ignored; each other line splits at
    its first ``=``; keys are trimmed and lower-cased, values trimmed, and a
    later line wins over an earlier one with the same key. The record is
    ``(name, type, lifetime, from_node, to_node, props)``.
    """
    f = files.where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
    name = F.regexp_extract("path", r"([^/]+)\.properties$", 1)
    kept = F.filter(_lines(), lambda s: (F.trim(s) != "") & ~F.trim(s).startswith("#") & s.contains("="))
    entries = F.transform(kept, lambda s: F.struct(
        F.lower(F.trim(F.substring_index(s, "=", 1))).alias("k"),
        F.trim(F.regexp_extract(s, "^[^=]*=(.*)$", 1)).alias("v")))
    empty = F.create_map().cast("map<string,string>")
    props = F.aggregate(entries, empty, lambda acc, e: F.map_concat(
        F.map_filter(acc, lambda k, v: k != e["k"]), F.create_map(e["k"], e["v"])))
    rec = f.select(name.alias("name"), props.alias("props"))
    return rec.select(
        "name", F.col("props")["type"].alias("type"),
        F.col("props")["technical_lifetime"].try_cast("double").cast("int").alias("lifetime"),
        F.col("props")["fromnode"].try_cast("long").alias("from_node"),
        F.col("props")["tonode"].try_cast("long").alias("to_node"),
        "props")
