"""Jobs over raw report files: water reports, electric-vehicle hourly
reports and road-asset properties files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from infrascope.plans import inputs
from infrascope.sources import reports as R


def _files(spark, root) -> DataFrame:
    return inputs.table(spark, root, "report_files")


def parse_water_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily water report files as long rows of run, year, day, node, value."""
    return R.parse_water_reports(_files(spark, root))


PARSE_WATER_REPORTS_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '^water_reports/([^/]+)/', 1) AS model_run,
                  list_transform(string_split(body, chr(10)), lambda s: regexp_replace(s, '\\r$', '')) AS lines
           FROM report_files WHERE starts_with(path, 'water_reports/')),
h AS (SELECT path, model_run, list_transform(string_split(lines[2], ','), lambda x: trim(x)) AS head,
             unnest(lines[3:]) AS line FROM f),
r AS (SELECT path, model_run, head, string_split(line, ',') AS cells FROM h WHERE trim(line) <> ''),
c AS (SELECT path, model_run, head, cells, unnest(range(1, len(head) + 1)) AS i FROM r)
SELECT path, model_run,
       TRY_CAST(trim(cells[list_position(list_transform(head, lambda x: lower(x)), 'year')]) AS INTEGER) AS year,
       TRY_CAST(trim(cells[list_position(list_transform(head, lambda x: lower(x)), 'day')]) AS INTEGER) AS day,
       head[i] AS node,
       CASE WHEN trim(cells[i]) <> '' THEN TRY_CAST(trim(cells[i]) AS DOUBLE) END AS value
FROM c WHERE lower(head[i]) NOT IN ('replicate', 'year', 'day') AND i <= len(cells)"""


def melt_ev_reports(spark: SparkSession, root: str) -> DataFrame:
    """Hourly electric-vehicle report files melted to one row per hour."""
    return R.melt_ev_reports(_files(spark, root))


MELT_EV_REPORTS_SQL = """
WITH names AS (SELECT ['MIDNIGHT', 'ONEAM', 'TWOAM', 'THREEAM', 'FOURAM', 'FIVEAM', 'SIXAM', 'SEVENAM', 'EIGHTAM',
                       'NINEAM', 'TENAM', 'ELEVENAM', 'NOON', 'ONEPM', 'TWOPM', 'THREEPM', 'FOURPM', 'FIVEPM',
                       'SIXPM', 'SEVENPM', 'EIGHTPM', 'NINEPM', 'TENPM', 'ELEVENPM'] AS n),
f AS (SELECT path, list_transform(string_split(body, chr(10)), lambda s: regexp_replace(s, '\\r$', '')) AS lines
      FROM report_files WHERE starts_with(path, 'ev_reports/')),
h AS (SELECT path, list_transform(string_split(lines[1], ','), lambda x: trim(x)) AS head,
             unnest(lines[2:]) AS line FROM f),
r AS (SELECT path, head, string_split(line, ',') AS cells FROM h WHERE trim(line) <> ''),
c AS (SELECT path, head, cells, unnest(range(1, len(head) + 1)) AS i FROM r)
SELECT path,
       TRY_CAST(trim(cells[list_position(list_transform(head, lambda x: lower(x)), 'year')]) AS INTEGER) AS year,
       trim(cells[list_position(list_transform(head, lambda x: lower(x)), 'zone')]) AS zone,
       head[i] AS hour_name, CAST(list_position(names.n, upper(head[i])) - 1 AS INTEGER) AS hour,
       CAST(list_position(names.n, upper(head[i])) AS INTEGER) AS "interval",
       CASE WHEN trim(cells[i]) <> '' THEN TRY_CAST(trim(cells[i]) AS DOUBLE) END AS value
FROM c, names WHERE list_contains(names.n, upper(head[i]))"""


def parse_asset_properties(spark: SparkSession, root: str) -> DataFrame:
    """One record per road-asset properties file."""
    return R.parse_properties(_files(spark, root))
