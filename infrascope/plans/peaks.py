"""Representative peak weeks: four weeks cut from each run-year's hourly
results and renumbered as the 672 hours of a seasonal-week calendar.

For each run and year, national hourly totals (absent hours count as zero)
give each Monday-to-Sunday week its peak; the last week is dropped; the weeks
at the minimum, the two terciles and the maximum of the sorted peaks are
chosen (nearest rank, halves to even); each window is the 168 hours starting
three days before the week's Sunday. Every step is grouped by run and year,
and each group holds at most 53 weeks, so no step gathers much in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infrascope.functions.calendars import week_ending_sunday
from infrascope.operators.joins import small
from infrascope.operators.summarise import exact_sum
from infrascope.plans import inputs
from infrascope.plans.sql_common import CLEAN_CELLS_CTE, with_ctes
from infrascope.session import shared_dir

HOURS_PER_YEAR = 8760
DAYS_PER_YEAR = 365
WINDOW_HOURS = 168
# Quantiles of the sorted week peaks whose weeks are kept.
PEAK_QUANTILES = [0.0, 1 / 3, 2 / 3, 1.0]
# The window starts this many days before the Sunday ending the chosen week.
WINDOW_LEAD_DAYS = 3

GROUP = ["model_run", "timestep"]


def _jan1() -> F.Column:
    return F.make_date(F.col("timestep"), F.lit(1), F.lit(1))


def week_peaks(hourly: DataFrame) -> DataFrame:
    """Peak of each Monday-to-Sunday week per run and year, weeks labelled by
    their Sunday, absent hours counted as zero.

    ``hourly`` has ``(model_run, timestep, interval, total)``. Every week the
    8,760-hour year touches is listed, with ``hours`` (its hours within the
    year) and ``present`` (hours with data); a week missing any hour has a
    peak of at least zero.
    """
    h = hourly.withColumn("label", week_ending_sunday(F.date_add(_jan1(), F.floor((F.col("interval") - 1) / 24)
                                                                 .cast("int"))))
    seen = h.groupBy(*GROUP, "label").agg(F.max(F.coalesce("total", F.lit(0.0))).alias("_max"),
                                          F.count(F.lit(1)).alias("present"))
    # A run-year has at most 53 weeks with data, so they fit a row, beside which all its weeks are listed.
    known = F.when(F.col("label").isNotNull(), F.struct("label", F.struct("_max", "present")))
    years = seen.groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(known)).alias("_seen"))
    last_day = F.date_add(_jan1(), DAYS_PER_YEAR - 1)
    weeks = years.select(*GROUP, "_seen", F.explode(F.sequence(week_ending_sunday(_jan1()), week_ending_sunday(last_day),
                                                               F.expr("INTERVAL 7 DAYS"))).alias("label"))
    in_year = (F.datediff(F.least(F.col("label"), last_day), F.greatest(F.date_sub("label", 6), _jan1())) + 1) * 24
    week = F.try_element_at("_seen", F.col("label"))
    j = weeks.select(*GROUP, "label", in_year.cast("int").alias("hours"), week["_max"].alias("_max"), week["present"].alias("present"))
    present = F.coalesce("present", F.lit(0))
    peak = F.when(present < F.col("hours"), F.greatest(F.coalesce("_max", F.lit(0.0)), F.lit(0.0))) \
        .otherwise(F.col("_max"))
    return j.select(*GROUP, "label", "hours", present.alias("present"), peak.alias("peak"))


def select_peak_weeks(peaks: DataFrame) -> DataFrame:
    """The four chosen weeks per run and year, in date order: ``position``
    1..4 and the window's first hour ``start_hour`` (1-based).

    Groups whose four values are not distinct, or whose windows leave the
    year, are dropped.
    """
    w_all = Window.partitionBy(*GROUP)
    kept = (peaks.withColumn("_last", F.max("label").over(w_all)).where(F.col("label") < F.col("_last"))
            .drop("_last"))
    ranked = (kept.withColumn("_r", F.row_number().over(Window.partitionBy(*GROUP).orderBy("peak", "label")) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(w_all)))
    targets = F.array(*[F.bround((F.col("_n") - 1) * F.lit(q), 0).cast("int") for q in PEAK_QUANTILES])
    picked_values = (ranked.where(F.array_contains(targets, F.col("_r")))
                     .groupBy(*GROUP).agg(F.collect_set("peak").alias("_values")))
    first_week = kept.groupBy(*GROUP, "peak").agg(F.min("label").alias("label"))
    chosen = (first_week.join(picked_values, GROUP)
              .where(F.array_contains("_values", F.col("peak")) & (F.size("_values") == len(PEAK_QUANTILES))))
    start = F.datediff(F.date_sub("label", WINDOW_LEAD_DAYS), _jan1()) * 24 + 1
    chosen = chosen.select(*GROUP, "label", start.alias("start_hour"))
    w_pos = Window.partitionBy(*GROUP).orderBy("label")
    chosen = chosen.withColumn("position", F.row_number().over(w_pos))
    outside = ((F.col("start_hour") < 1) | (F.col("start_hour") + WINDOW_HOURS - 1 > HOURS_PER_YEAR))
    bad = chosen.where(outside).select(*GROUP).distinct()
    return chosen.join(bad, GROUP, "left_anti").select(*GROUP, "position", "label", "start_hour")


def sample_peak_weeks(cells: DataFrame, weeks: DataFrame) -> DataFrame:
    """Cut the chosen windows from every output and region of each run-year
    and renumber the hours 1..672 (``seasonal_hour``); hours without a cell
    are 0.

    The window hours (672 per run-year) are a small table, counted and
    broadcast: to the output-region combinations of each run-year, and to the
    cells, so that only hours in a window are shuffled.
    """
    hours = (weeks.select(*GROUP, "position", "start_hour",
                          F.explode(F.sequence(F.lit(0), F.lit(WINDOW_HOURS - 1))).alias("offset"))
             .select(*GROUP, (F.col("offset") + 1 + (F.col("position") - 1) * WINDOW_HOURS).alias("seasonal_hour"),
                     (F.col("start_hour") + F.col("offset")).alias("interval")))
    hours = small(hours)
    combos = cells.select(*GROUP, "output_name", "region").distinct()
    grid = combos.join(hours, GROUP)
    present = (cells.select(*GROUP, "output_name", "region", "interval", "value")
               .join(hours, GROUP + ["interval"], "left_semi").withColumn("_hit", F.lit(True)))
    j = grid.join(present, GROUP + ["output_name", "region", "interval"], "left")
    value = F.when(F.col("_hit"), F.col("value")).otherwise(F.lit(0.0))
    return j.select(*GROUP, "output_name", "region", F.col("seasonal_hour").cast("int"),
                    F.col("interval").cast("int").alias("source_hour"), value.alias("value"))


def peak_week_sampling(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Four representative peak weeks of every run-year's hourly results,
    renumbered as 672 seasonal-week hours.

    The week peaks (at most 53 rows per run-year) and the chosen weeks (four
    per run-year) are checkpointed: both are read by several branches of the
    selection, and without it each branch would recompute the hourly totals
    from the result cells.
    """
    cells = inputs.cells(spark, root, cells=cells, by=[*GROUP, "interval"]).where(F.col("interval_dim") == "hourly")
    hourly = cells.groupBy(*GROUP, "interval").agg(exact_sum("value").alias("total"))
    shared_dir(spark)
    peaks = week_peaks(hourly).checkpoint(eager=True)
    weeks = select_peak_weeks(peaks).checkpoint(eager=True)
    return sample_peak_weeks(cells, weeks)


PEAK_WEEK_SAMPLING_SQL = with_ctes(CLEAN_CELLS_CTE) + """
, hc AS (SELECT * FROM clean_cells WHERE interval_dim = 'hourly')
, h AS (SELECT model_run, timestep, "interval", coalesce(CAST(sum(CAST(value AS DECIMAL(38,18))) AS DOUBLE), 0) AS total
        FROM hc GROUP BY ALL)
, g AS (SELECT DISTINCT model_run, timestep FROM h)
, days AS (SELECT g.model_run, g.timestep, make_date(g.timestep, 1, 1) + CAST(d.range AS INTEGER) AS day
           FROM g, range(0, 365) d)
, wk AS (SELECT model_run, timestep, day + CAST((7 - isodow(day)) % 7 AS INTEGER) AS label, count(*) * 24 AS hours
         FROM days GROUP BY ALL)
, hw AS (SELECT model_run, timestep, make_date(timestep, 1, 1) + CAST(("interval" - 1) // 24 AS INTEGER) AS day, total FROM h)
, seen AS (SELECT model_run, timestep, day + CAST((7 - isodow(day)) % 7 AS INTEGER) AS label, max(total) AS mx,
                  count(*) AS present FROM hw GROUP BY ALL)
, p AS (SELECT wk.model_run, wk.timestep, wk.label,
               CASE WHEN coalesce(seen.present, 0) < wk.hours THEN greatest(coalesce(seen.mx, 0), 0) ELSE seen.mx END AS peak
        FROM wk LEFT JOIN seen USING (model_run, timestep, label))
, k AS (SELECT p.* FROM p JOIN (SELECT model_run, timestep, max(label) AS last FROM p GROUP BY ALL) l
          USING (model_run, timestep) WHERE p.label < l.last)
, r AS (SELECT *, row_number() OVER (PARTITION BY model_run, timestep ORDER BY peak, label) - 1 AS rk,
               count(*) OVER (PARTITION BY model_run, timestep) AS n FROM k)
, t AS (SELECT DISTINCT model_run, timestep, peak FROM r
        WHERE rk IN (round_even((n - 1) * 0.0, 0), round_even((n - 1) * (1 / 3), 0),
                     round_even((n - 1) * (2 / 3), 0), round_even((n - 1) * 1.0, 0)))
, tv AS (SELECT model_run, timestep FROM t GROUP BY ALL HAVING count(*) = 4)
, c AS (SELECT k.model_run, k.timestep, min(k.label) AS label FROM k JOIN t USING (model_run, timestep, peak)
        JOIN tv USING (model_run, timestep) GROUP BY k.model_run, k.timestep, k.peak)
, cw AS (SELECT *, row_number() OVER (PARTITION BY model_run, timestep ORDER BY label) AS position,
                CAST((label - 3 - make_date(timestep, 1, 1)) * 24 + 1 AS INTEGER) AS start_hour FROM c)
, ok AS (SELECT model_run, timestep FROM cw GROUP BY ALL HAVING min(start_hour) >= 1 AND max(start_hour) + 167 <= 8760)
, win AS (SELECT cw.model_run, cw.timestep, CAST(168 * (position - 1) + o.range + 1 AS INTEGER) AS seasonal_hour,
                 CAST(start_hour + o.range AS INTEGER) AS source_hour
          FROM cw JOIN ok USING (model_run, timestep), range(0, 168) o)
, combos AS (SELECT DISTINCT model_run, timestep, output_name, region FROM hc)
SELECT combos.model_run, combos.timestep, combos.output_name, combos.region, win.seasonal_hour, win.source_hour,
       CASE WHEN c2.model_run IS NULL THEN 0.0 ELSE c2.value END AS value
FROM combos JOIN win USING (model_run, timestep)
LEFT JOIN hc c2 ON c2.model_run = combos.model_run AND c2.timestep = combos.timestep
  AND c2.output_name = combos.output_name AND c2.region = combos.region AND c2."interval" = win.source_hour"""
