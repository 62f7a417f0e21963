"""Jobs over the result tables: ingest, inventory, slices and comparisons.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a DataFrame. Each job that has an exact plain-SQL
statement of its result keeps it here as ``<JOB>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.operators.checks import cell_violations, quarantine
from infrascope.operators.config import previous_year_pairing as _previous_year_pairing
from infrascope.operators.joins import small
from infrascope.operators.reshape import densify_members, pivot_wide, subset_dimension
from infrascope.plans import inputs
from infrascope.plans.sql_common import CLEAN_CELLS_CTE, LATEST_RUNS_CTE, with_ctes
from infrascope.session import job_dir
from infrascope.sources.results import SLICE_KEYS, clean_cells, cleaning_tasks
from infrascope.sources.slices import MOVED_BY_TASKS, read_slices, write_slices
from infrascope.sources.tables import written


def ingest_results(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw result rows and write them partitioned for later jobs.

    The table lands in a new folder under the session's shared checkpoint
    folder, partitioned by run, model, output and year, and is returned as
    read back from there.
    """
    path = job_dir(spark, "clean_table")
    write_slices(inputs.cells_by_slice(spark, root), path, dealt=True)
    return read_slices(spark, path)


INGEST_RESULTS_SQL = with_ctes(CLEAN_CELLS_CTE) + "SELECT * FROM clean_cells"


def annual_national_totals(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Total of each output over all regions and intervals per run and year."""
    return (inputs.cells(spark, root, cells=cells)
            .groupBy("model_run", "model", "output_name", "timestep")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("cells"),
                 F.min("unit").alias("unit")))


ANNUAL_NATIONAL_TOTALS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, model, output_name, timestep, sum(value) AS total, count(*) AS cells, min(unit) AS unit
FROM clean_cells GROUP BY ALL"""


def result_inventory(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Which runs, models, outputs and years have results, with cell counts."""
    return (inputs.cells(spark, root, cells=cells)
            .groupBy("model_run", "model", "output_name", "timestep")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count_if(F.col("value").isNull()).alias("null_cells"),
                 F.min("interval_dim").alias("interval_dim"),
                 F.max("written_at").alias("last_written")))


RESULT_INVENTORY_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, model, output_name, timestep, count(*) AS cells,
       count(*) FILTER (WHERE value IS NULL) AS null_cells,
       min(interval_dim) AS interval_dim, max(written_at) AS last_written
FROM clean_cells GROUP BY ALL"""


def filter_run_years(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Clean cells whose year is one of their run's listed years.

    The run-year list has one row per run and year, a tiny fraction of the
    cells; the semi join lets the adaptive planner broadcast it.
    """
    years = inputs.runs(spark, root).select("model_run", F.explode("years").alias("timestep"))
    c = inputs.cells(spark, root, cells=cells)
    return (c.join(years, ["model_run", "timestep"], "left_semi")
            .select(*[x for x in c.columns if x not in ("decision", "written_at")]))


FILTER_RUN_YEARS_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
SELECT model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval", value, unit
FROM clean_cells c WHERE EXISTS (
  SELECT 1 FROM run_years y WHERE y.model_run = c.model_run AND y.timestep = c.timestep)"""


def _members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct region members without geometry (a fixed, small dimension).

    Codes are put in the canonical form of the clean table (trimmed,
    upper-case) so they compare equal to the regions of result cells.
    """
    return inputs.members(spark, root)


def attach_region_names(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Clean cells with the region's display name and a membership flag.

    Region members are a fixed dimension (hundreds of rows), so the lookup is
    broadcast; one member per code keeps the join from repeating cells.
    """
    members = (_members(spark, root).groupBy("region_dim", "region_code")
               .agg(F.min("region_name").alias("region_name")))
    cells = inputs.cells(spark, root, cells=cells)
    joined = cells.join(
        small(members),
        (cells.region_dim == members.region_dim) & (cells.region == members.region_code), "left")
    return joined.select(
        cells.model_run, cells.output_name, cells.timestep, cells.region_dim, cells.region,
        cells.interval, members.region_name, members.region_code.isNotNull().alias("known"))


ATTACH_REGION_NAMES_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, members AS (SELECT region_dim, upper(trim(region_code)) AS region_code, min(region_name) AS region_name
             FROM region_members GROUP BY ALL)
SELECT c.model_run, c.output_name, c.timestep, c.region_dim, c.region, c."interval", m.region_name,
       m.region_code IS NOT NULL AS known
FROM clean_cells c LEFT JOIN members m ON c.region_dim = m.region_dim AND c.region = m.region_code"""


def derive_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Region members seen in the results, with raw row counts per member and
    the number of members of each dimension (a grouped count joined back, so
    no dimension's members are gathered in one task)."""
    rows = (inputs.raw_rows(spark, root).groupBy("region_dim", "region")
            .agg(F.count(F.lit(1)).alias("rows")))
    members = rows.groupBy("region_dim").agg(F.count(F.lit(1)).alias("members"))
    return rows.join(small(members), "region_dim").select("region_dim", "region", "rows", "members")


DERIVE_DIMENSION_SQL = """
WITH r AS (SELECT region_dim, upper(trim(region)) AS region, count(*) AS rows FROM result_values GROUP BY ALL)
SELECT region_dim, region, rows, count(*) OVER (PARTITION BY region_dim) AS members FROM r"""


def missing_members(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Members of a region dimension that a run's output never reports.

    The expected rows are each output slice times the members of its region
    dimension (a fixed dimension, broadcast); cells present are removed with an
    anti join on the slice and region.
    """
    cells = inputs.cells(spark, root, cells=cells)
    slice_keys = ["model_run", "output_name", "timestep", "region_dim"]
    slices = cells.select(*slice_keys).distinct()
    members = _members(spark, root).select("region_dim", F.col("region_code").alias("region")).distinct()
    expected = slices.join(small(members), "region_dim")
    present = cells.select(*slice_keys, "region").distinct()
    return expected.join(present, slice_keys + ["region"], "left_anti").select(*slice_keys, "region")


MISSING_MEMBERS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, slices AS (SELECT DISTINCT model_run, output_name, timestep, region_dim FROM clean_cells)
, present AS (SELECT DISTINCT model_run, output_name, timestep, region_dim, region FROM clean_cells)
SELECT s.model_run, s.output_name, s.timestep, s.region_dim, m.region_code AS region
FROM slices s JOIN (SELECT DISTINCT region_dim, upper(trim(region_code)) AS region_code FROM region_members) m ON s.region_dim = m.region_dim
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.model_run = s.model_run AND p.output_name = s.output_name
  AND p.timestep = s.timestep AND p.region_dim = s.region_dim AND p.region = m.region_code)"""


def slice_outputs(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Electricity generation outputs, liquid fuels excluded, for seasonal-week
    intervals 1..168. The filters are on grouping keys of the clean table, so
    Catalyst pushes them below the per-cell reduction into the scan."""
    c = inputs.cells(spark, root, cells=cells)
    return (c.where(F.col("output_name").startswith("elec_gen_")
                    & (F.col("output_name") != "elec_gen_liquid_fuels")
                    & (F.col("interval_dim") == "seasonal_week")
                    & F.col("interval").between(1, 168))
            .select("model_run", "output_name", "timestep", "region", "interval", "value"))


SLICE_OUTPUTS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, output_name, timestep, region, "interval", value FROM clean_cells
WHERE starts_with(output_name, 'elec_gen_') AND output_name <> 'elec_gen_liquid_fuels'
  AND interval_dim = 'seasonal_week' AND "interval" BETWEEN 1 AND 168"""


def extract_region_subset(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """District cells restricted to districts named A to M, relabelled.

    The subset is derived from the district names; a subset member that is not
    a known district fails the job.
    """
    members = _members(spark, root).where(F.col("region_dim") == "lad_uk_2016")
    subset = members.where(F.upper(F.substring("region_name", 1, 1)).between("A", "M")) \
        .select(F.col("region_code").alias("region")).distinct()
    cells = inputs.cells(spark, root, cells=cells).where(F.col("region_dim") == "lad_uk_2016")
    return subset_dimension(
        cells, subset, members.select(F.col("region_code").alias("region")).distinct(),
        "region", "lad_subset",
    ).select("model_run", "output_name", "timestep", "region_dim", "region", "interval_dim",
             "interval", "value")


EXTRACT_REGION_SUBSET_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, subset AS (SELECT DISTINCT upper(trim(region_code)) AS region_code FROM region_members
             WHERE region_dim = 'lad_uk_2016' AND upper(substr(region_name, 1, 1)) BETWEEN 'A' AND 'M')
SELECT model_run, output_name, timestep, 'lad_subset' AS region_dim, region, interval_dim, "interval", value
FROM clean_cells WHERE region_dim = 'lad_uk_2016' AND region IN (SELECT region_code FROM subset)"""


def densify_cells(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Every energy hub and seasonal-week interval for each output slice.

    Absent cells become 0; present null values stay null. A region outside the
    hubs or an interval outside 1..672 fails the job.
    """
    hubs = _members(spark, root).where(F.col("region_dim") == "energy_hub") \
        .select(F.col("region_code").alias("region")).distinct()
    cells = inputs.cells(spark, root, cells=cells).where(F.col("interval_dim") == "seasonal_week")
    return densify_members(
        cells.select("model_run", "output_name", "timestep", "region", "interval", "value"),
        slice_keys=["model_run", "output_name", "timestep"],
        members=hubs, member_col="region", interval_col="interval", n_intervals=672)


DENSIFY_CELLS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, c AS (SELECT * FROM clean_cells WHERE interval_dim = 'seasonal_week')
, slices AS (SELECT DISTINCT model_run, output_name, timestep FROM c)
, hubs AS (SELECT DISTINCT upper(trim(region_code)) AS region FROM region_members WHERE region_dim = 'energy_hub')
, grid AS (SELECT s.*, h.region, i."interval" FROM slices s, hubs h,
             (SELECT range AS "interval" FROM range(1, 673)) i)
SELECT g.model_run, g.output_name, g.timestep, g.region, g."interval",
       CASE WHEN c.model_run IS NULL THEN 0.0 ELSE c.value END AS value
FROM grid g LEFT JOIN c USING (model_run, output_name, timestep, region, "interval")"""


TRANSPORT_OUTPUTS = ["ev_electricity", "vehicle_trips", "congestion_index", "fuel_consumption_petrol"]


def pivot_regions_wide(spark: SparkSession, root: str) -> DataFrame:
    """Transport outputs laid out one column per output, duplicates averaged.

    Works on the raw rows (every decision and write), so repeated keys are
    averaged as a pivot table would. The member list is passed explicitly so
    Spark does not scan for the distinct outputs first.
    """
    rows = inputs.raw_rows(spark, root).where(F.col("model") == "transport")
    return pivot_wide(rows, ["model_run", "timestep", "region", "interval"], "output_name",
                      TRANSPORT_OUTPUTS, "value", how="mean")


PIVOT_REGIONS_WIDE_SQL = """
WITH r AS (SELECT model_run, timestep, upper(trim(region)) AS region, "interval", output_name,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM result_values WHERE model = 'transport')
SELECT model_run, timestep, region, "interval",
  avg(value) FILTER (WHERE output_name = 'ev_electricity') AS ev_electricity,
  avg(value) FILTER (WHERE output_name = 'vehicle_trips') AS vehicle_trips,
  avg(value) FILTER (WHERE output_name = 'congestion_index') AS congestion_index,
  avg(value) FILTER (WHERE output_name = 'fuel_consumption_petrol') AS fuel_consumption_petrol
FROM r WHERE output_name IN ('ev_electricity', 'vehicle_trips', 'congestion_index', 'fuel_consumption_petrol')
GROUP BY ALL"""


def resolve_run_config(spark: SparkSession, root: str) -> DataFrame:
    """One current definition per run with sorted distinct years and base year."""
    return inputs.runs(spark, root)


RESOLVE_RUN_CONFIG_SQL = with_ctes(LATEST_RUNS_CTE) + """
, y AS (SELECT *, list_sort(list_distinct(list_filter(timesteps, lambda t: t IS NOT NULL))) AS ys FROM latest_runs)
SELECT model_run, sos_model, ys AS years, list_min(ys) AS base_year, CAST(len(ys) AS INTEGER) AS n_years, strategy,
       baseline_run, budget, scenarios['population'] AS population_variant,
       scenarios['fuel_price'] AS fuel_price_variant, narratives
FROM y"""


def previous_year_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Each run year paired with the run's previous listed year and base year."""
    return _previous_year_pairing(inputs.table(spark, root, "run_config"))


PREVIOUS_YEAR_PAIRING_SQL = with_ctes(LATEST_RUNS_CTE) + """
SELECT model_run, timestep, lag(timestep) OVER (PARTITION BY model_run ORDER BY timestep) AS previous,
       min(timestep) OVER (PARTITION BY model_run) AS base_year,
       timestep = min(timestep) OVER (PARTITION BY model_run) AS is_base
FROM run_years WHERE timestep IS NOT NULL"""


def mean_across_strategies(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Broadband coverage outputs averaged over the runs of each sos model."""
    rc = inputs.runs(spark, root).select("model_run", "sos_model")
    c = inputs.cells(spark, root, cells=cells).where(
        (F.col("model") == "digital_comms") & F.col("output_name").endswith("_coverage"))
    return (c.join(rc, "model_run")
            .groupBy("sos_model", "output_name", "timestep", "region")
            .agg(F.avg("value").alias("mean"),
                 F.count_distinct(F.when(F.col("value").isNotNull(), F.col("model_run"))).alias("runs")))


MEAN_ACROSS_STRATEGIES_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
SELECT r.sos_model, c.output_name, c.timestep, c.region, avg(c.value) AS mean,
       count(DISTINCT CASE WHEN c.value IS NOT NULL THEN c.model_run END) AS runs
FROM clean_cells c JOIN latest_runs r USING (model_run)
WHERE c.model = 'digital_comms' AND ends_with(c.output_name, '_coverage')
GROUP BY ALL"""


def _run_totals(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    return (inputs.cells(spark, root, cells=cells).groupBy("model_run", "output_name", "timestep")
            .agg(F.sum("value").alias("total")))


def stack_run_totals(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """National totals of every run tagged with its scenario variants."""
    tags = inputs.runs(spark, root).select("model_run", "population_variant", "fuel_price_variant")
    return _run_totals(spark, root, cells=cells).join(tags, "model_run", "left")


STACK_RUN_TOTALS_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
, t AS (SELECT model_run, output_name, timestep, sum(value) AS total FROM clean_cells GROUP BY ALL)
SELECT t.*, r.scenarios['population'] AS population_variant, r.scenarios['fuel_price'] AS fuel_price_variant
FROM t LEFT JOIN latest_runs r USING (model_run)"""


def compare_to_baseline(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Each run's output totals against those of its baseline run.

    ``diff`` is the difference, ``log_diff`` the difference of natural logs
    (both totals positive) and ``rel`` the relative change as a fraction.
    """
    totals = _run_totals(spark, root, cells=cells)
    pairs = inputs.runs(spark, root).where(F.col("baseline_run").isNotNull()) \
        .select("model_run", "baseline_run")
    runs_ = totals.join(pairs, "model_run")
    base = totals.select(F.col("model_run").alias("baseline_run"), "output_name", "timestep",
                         F.col("total").alias("base"))
    j = runs_.join(base, ["baseline_run", "output_name", "timestep"], "left")
    t, b = F.col("total"), F.col("base")
    return j.select(
        "model_run", "output_name", "timestep", t.alias("value"), b,
        (t - b).alias("diff"),
        F.when((t > 0) & (b > 0), F.ln(t) - F.ln(b)).alias("log_diff"),
        F.try_divide(t - b, F.when(b != 0, b)).alias("rel"))


def largest_difference(compared: DataFrame, keys: list[str]) -> DataFrame:
    """The largest absolute difference from the baseline per group of
    ``keys`` (for example per output and year across runs), and the run where
    it occurs (smallest run name on ties)."""
    pick = F.min(F.struct((-F.abs("diff")).alias("_n"), F.col("model_run").alias("run")))
    out = compared.where(F.col("diff").isNotNull()).groupBy(*keys).agg(pick.alias("_p"))
    return out.select(*keys, (-F.col("_p._n")).alias("max_abs_diff"), F.col("_p.run").alias("model_run"))


COMPARE_TO_BASELINE_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
, t AS (SELECT model_run, output_name, timestep, sum(value) AS total FROM clean_cells GROUP BY ALL)
SELECT t.model_run, t.output_name, t.timestep, t.total AS value, b.total AS base, t.total - b.total AS diff,
       CASE WHEN t.total > 0 AND b.total > 0 THEN ln(t.total) - ln(b.total) END AS log_diff,
       (t.total - b.total) / nullif(b.total, 0) AS rel
FROM t JOIN latest_runs r ON r.model_run = t.model_run AND r.baseline_run IS NOT NULL
LEFT JOIN t b ON b.model_run = r.baseline_run AND b.output_name = t.output_name AND b.timestep = t.timestep"""


def validate_results(spark: SparkSession, root: str) -> DataFrame:
    """Every problem in the raw result rows, one row per check and cell.
    The violations are stored, and the rows of failing cells quarantined
    beside them, apart from the clean table."""
    path = job_dir(spark, "validation")
    write_validation(spark, root, path)
    return spark.read.parquet(f"{path}/violations")


def result_violations(spark: SparkSession, root: str) -> DataFrame:
    """The violations, computed from the raw result rows."""
    members = inputs.members(spark, root).select("region_dim", F.col("region_code").alias("region"))
    years = inputs.runs(spark, root).select("model_run", F.explode("years").alias("timestep"))
    return cell_violations(inputs.table(spark, root, "result_values"), members, years)


def write_validation(spark: SparkSession, root: str, path: str) -> None:
    """Write the violations table and the quarantined raw rows under
    ``path`` (``violations`` and ``quarantine`` folders)."""
    raw = inputs.table(spark, root, "result_values")
    violations = result_violations(spark, root)
    violations.write.mode("overwrite").parquet(f"{path}/violations")
    stored = spark.read.parquet(f"{path}/violations")
    _, bad = quarantine(raw, stored)
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")


VALIDATE_RESULTS_SQL = with_ctes(CLEAN_CELLS_CTE, LATEST_RUNS_CTE) + """
, rr AS (SELECT * FROM raw_rows)
, dups AS (SELECT DISTINCT model_run, model, output_name, timestep, region_dim, upper(trim(region)) AS region,
                  interval_dim, "interval" FROM (
             SELECT model_run, model, decision, output_name, timestep, region_dim, region, interval_dim, "interval",
                    value, unit, written_at, count(*) AS c
             FROM result_values GROUP BY ALL) WHERE c > 1)
, pd AS (SELECT model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval", decision,
                count(*) AS n, count(DISTINCT written_at) AS w FROM rr GROUP BY ALL)
, pc AS (SELECT model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval",
                sum(n) AS n, arg_max(w, decision) AS w FROM pd GROUP BY ALL)
, mem AS (SELECT DISTINCT region_dim, upper(trim(region_code)) AS region FROM region_members)
, j AS (SELECT pc.*, c.value, d.model_run IS NOT NULL AS dup, m.region IS NOT NULL AS known,
               EXISTS (SELECT 1 FROM run_years y WHERE y.model_run = pc.model_run AND y.timestep = pc.timestep) AS timed,
               CASE pc.interval_dim WHEN 'hourly' THEN 8760 WHEN 'seasonal_week' THEN 672
                    WHEN 'annual_day_hours' THEN 24 WHEN 'daily' THEN 365 WHEN 'annual' THEN 1 END AS len
        FROM pc JOIN clean_cells c USING (model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval")
        LEFT JOIN dups d USING (model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval")
        LEFT JOIN mem m ON m.region_dim = pc.region_dim AND m.region = pc.region)
, f AS (SELECT 'duplicate_row' AS "check", * FROM j WHERE dup
  UNION ALL SELECT 'rewritten', * FROM j WHERE w > 1
  UNION ALL SELECT 'null_value', * FROM j WHERE value IS NULL
  UNION ALL SELECT 'negative_value', * FROM j WHERE value < 0
  UNION ALL SELECT 'unknown_region', * FROM j WHERE NOT known
  UNION ALL SELECT 'bad_interval', * FROM j WHERE len IS NULL OR "interval" NOT BETWEEN 1 AND len
  UNION ALL SELECT 'untimed_year', * FROM j WHERE NOT timed)
SELECT "check", model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval",
       CAST(n AS BIGINT) AS n FROM f"""


# Rows written before this time form the stored table of the upsert job; the
# rest arrive as the batch.
UPSERT_SPLIT = "2026-04-05 00:00:00"


def upsert_result_slices(spark: SparkSession, root: str) -> DataFrame:
    """Clean table of the rows written before the split time, with the slices
    of the later rows merged in; returned as read back.

    A batch slice replaces the stored one whole, whichever model wrote it. Only
    the slices of the batch are written."""
    raw = inputs.table(spark, root, "result_values")
    early = F.col("written_at") < F.lit(UPSERT_SPLIT).cast("timestamp_ntz")
    path = job_dir(spark, "clean_table")
    old, new = (clean_cells(rows, SLICE_KEYS, cleaning_tasks(rows)) for rows in (raw.where(early), raw.where(~early)))
    write_slices(old, path, dealt=True)
    write_slices(new, path, ["model_run", "output_name", "timestep"], dealt=True)
    return read_slices(spark, path)


UPSERT_RESULT_SLICES_SQL = """
WITH src AS (SELECT *, written_at < TIMESTAMP '2026-04-05 00:00:00' AS old FROM result_values),
c AS (SELECT old, model_run, model, output_name, timestep, region_dim, upper(trim(region)) AS region, interval_dim,
             "interval", decision, written_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit FROM src),
p AS (SELECT *, row_number() OVER (
        PARTITION BY old, model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval"
        ORDER BY decision DESC, written_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST) AS rn FROM c),
k AS (SELECT old, model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval", decision,
             CASE WHEN unit = 'MWh' THEN value * 0.001 ELSE value END AS value,
             CASE WHEN unit = 'MWh' THEN 'GWh' ELSE unit END AS unit, written_at FROM p WHERE rn = 1),
touched AS (SELECT DISTINCT model_run, output_name, timestep FROM k WHERE NOT old)
SELECT * EXCLUDE (old) FROM k WHERE NOT old
UNION ALL
SELECT * EXCLUDE (old) FROM k WHERE old AND NOT EXISTS (
  SELECT 1 FROM touched t WHERE t.model_run = k.model_run AND t.output_name = k.output_name AND t.timestep = k.timestep)"""


EXPORT_FORMATS = ("parquet", "csv")
# Times keep their microseconds in text.
CSV_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_outputs(cells: DataFrame, root_path: str, no_clobber: bool = False) -> DataFrame:
    """Write clean cells as Parquet and as CSV, one folder per output slice
    ``(model_run, output_name, timestep)``, and return the rows written per
    slice and format.

    The cells are stored once, so both formats are written from the same rows
    without computing them twice. A task writes whole slices. With ``no_clobber`` a slice
    already present in a format is not rewritten: the slices to write are
    those absent from the existing copy (an anti join on the slice list),
    appended as new partition folders.
    """
    spark = cells.sparkSession
    keys = ["model_run", "output_name", "timestep"]
    rows = written(cells, job_dir(spark, "export_cells"))
    counts = None
    for fmt in EXPORT_FORMATS:
        path = f"{root_path}/{fmt}"
        todo = rows
        existing = _read_export(spark, path, fmt, rows)
        if no_clobber and existing is not None:
            todo = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
        writer = todo.repartition(*keys).write.partitionBy(*keys)
        if no_clobber or existing is None:
            writer = writer.mode("append").options(**MOVED_BY_TASKS)
        else:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if fmt == "csv":
            writer.option("header", True).options(**CSV_TIMES).csv(path)
        else:
            writer.parquet(path)
        c = todo.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("format", F.lit(fmt))
        counts = c if counts is None else counts.unionByName(c)
    return counts.select(*keys, "format", "rows")


def _read_export(spark: SparkSession, path: str, fmt: str, like: DataFrame) -> DataFrame | None:
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import AnalysisException
    try:
        if fmt == "csv":
            return spark.read.option("header", True).options(**CSV_TIMES).schema(like.schema).csv(path)
        return spark.read.schema(like.schema).parquet(path)
    except (AnalysisException, Py4JJavaError):
        return None


def export_results(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Store every clean output as Parquet and as CSV in a new folder, and
    report the rows written per output slice and format."""
    return export_outputs(inputs.cells(spark, root, cells=cells), job_dir(spark, "export"))


EXPORT_RESULTS_SQL = with_ctes(CLEAN_CELLS_CTE) + """
SELECT model_run, output_name, timestep, f.format, count(*) AS rows
FROM clean_cells, (VALUES ('parquet'), ('csv')) f(format) GROUP BY ALL"""


WIDE_OUTPUT = "ev_electricity"


def wide_layout(cells: DataFrame, members: DataFrame, index: list[str], dim: str = "region") -> DataFrame:
    """Long cells laid out for a wide table: every index row gets every
    member, in ascending code order (``position``, 1-based), with the cell's
    value or null.

    ``members`` is a fixed dimension (one column ``dim``); it is numbered once
    and attached to each index row as one array, so the grid needs no
    pairwise join of the facts.
    """
    ordered = members.select(dim).distinct().agg(F.array_sort(F.collect_list(dim)).alias("_m"))
    grid = (cells.select(*index).distinct().crossJoin(small(ordered))
            .select(*index, F.posexplode("_m").alias("_p", dim))
            .withColumn("position", (F.col("_p") + 1).cast("int")).drop("_p"))
    return grid.join(cells.select(*index, dim, "value"), index + [dim], "left")


def write_wide_files(long: DataFrame, path: str, index: list[str], lead: list[str], dim: str = "region",
                     separator: str = ",", number: str = "%.15f") -> None:
    """Write one wide text file per ``index`` group (folders by index value).

    A header names the ``lead`` columns and the members. Then comes one line
    for each combination of ``lead`` values, in their order, with the members in
    ``position`` order. Missing values are ``NaN``.

    Lines are built with built-in string functions from per-row arrays
    (bounded by the number of members), and each group's header sorts first
    within its task, so the files come out whole without a driver pass.
    """
    cell = F.when(F.col("value").isNull() | F.isnan("value"), F.lit("NaN")) \
        .otherwise(F.format_string(number, F.col("value")))
    rows = (long.groupBy(*index, *lead)
            .agg(F.array_sort(F.collect_list(F.struct("position", cell.alias("v"), F.col(dim).alias("m"))))
                 .alias("_cells")))
    order = F.struct(*[F.col(c).cast("long") for c in lead]).alias("_k")
    data = rows.select(*index, order, F.concat_ws(
        separator, *[F.col(c).cast("string") for c in lead], F.transform("_cells", lambda c: c["v"])).alias("value"))
    header = (rows.groupBy(*index).agg(F.min_by("_cells", F.struct(*lead)).alias("_f"))
              .select(*index, F.lit(None).cast(data.schema["_k"].dataType).alias("_k"),
                      F.concat_ws(separator, *map(F.lit, lead), F.transform("_f", lambda c: c["m"])).alias("value")))
    (data.unionByName(header).repartition(*index).sortWithinPartitions(*index, F.col("_k").asc_nulls_first())
     .drop("_k").write.mode("overwrite").partitionBy(*index).text(path))


def write_wide_csv(long: DataFrame, path: str, index: list[str], row_key: str = "interval",
                   dim: str = "region") -> None:
    """Comma-separated wide files with one line per ``row_key`` and 15 decimals."""
    write_wide_files(long, path, index, [row_key], dim)


def export_wide_table(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Electric-vehicle results laid out one column per district (ascending
    code order), written as one wide file per run and year for the simulator and
    returned in long form with each district's column position."""
    districts = (inputs.members(spark, root).where(F.col("region_dim") == "lad_uk_2016")
                 .select(F.col("region_code").alias("region")))
    cells = inputs.cells(spark, root, cells=cells).where(F.col("output_name") == WIDE_OUTPUT)
    long = written(wide_layout(cells, districts, ["model_run", "timestep", "interval"]), job_dir(spark, "wide_cells"))
    write_wide_csv(long, job_dir(spark, "wide_tables"), ["model_run", "timestep"])
    return long.select("model_run", "timestep", "interval", "region", "position", "value")


EXPORT_WIDE_TABLE_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, d AS (SELECT region, CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS position FROM (
          SELECT DISTINCT upper(trim(region_code)) AS region FROM region_members WHERE region_dim = 'lad_uk_2016'))
, c AS (SELECT * FROM clean_cells WHERE output_name = 'ev_electricity')
, k AS (SELECT DISTINCT model_run, timestep, "interval" FROM c)
SELECT k.model_run, k.timestep, k."interval", d.region, d.position, c.value
FROM k CROSS JOIN d LEFT JOIN c ON c.model_run = k.model_run AND c.timestep = k.timestep
  AND c."interval" = k."interval" AND c.region = d.region"""


def largest_baseline_difference(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Per output and year, the largest absolute difference of any run's
    total from its baseline run's total, and the run where it occurs."""
    return largest_difference(compare_to_baseline(spark, root, cells=cells), ["output_name", "timestep"])


LARGEST_BASELINE_DIFFERENCE_SQL = """
WITH c AS (""" + COMPARE_TO_BASELINE_SQL + """)
SELECT output_name, timestep, max(abs(diff)) AS max_abs_diff, arg_min(model_run, (-abs(diff), model_run)) AS model_run
FROM c WHERE diff IS NOT NULL GROUP BY ALL"""
