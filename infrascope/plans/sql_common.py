"""SQL fragments shared by the plain-SQL statements of the jobs' results.

Each query module keeps a plain-SQL statement of what its job returns, used
by the tests as an independent check of the DataFrame plan. The statements run
on DuckDB over the raw tables registered as views under their table names.
"""

# The clean cell table: canonical region, NaN as null, per cell the highest
# decision then the latest write, MWh rescaled to GWh.
CLEAN_CELLS_CTE = """
raw_rows AS (
  SELECT model_run, model, output_name, timestep, region_dim, upper(trim(region)) AS region,
         interval_dim, "interval", decision, written_at,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit
  FROM result_values
),
picked_rows AS (
  SELECT *, row_number() OVER (
      PARTITION BY model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval"
      ORDER BY decision DESC, written_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST) AS rn
  FROM raw_rows
),
clean_cells AS (
  SELECT model_run, model, output_name, timestep, region_dim, region, interval_dim, "interval", decision,
         CASE WHEN unit = 'MWh' THEN value * 0.001 ELSE value END AS value,
         CASE WHEN unit = 'MWh' THEN 'GWh' ELSE unit END AS unit,
         written_at
  FROM picked_rows WHERE rn = 1
)"""

# Latest definition per run, and its distinct years.
LATEST_RUNS_CTE = """
latest_runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_run ORDER BY created_at DESC, description DESC) AS rn
    FROM run_config) WHERE rn = 1
),
run_years AS (
  SELECT DISTINCT model_run, unnest(timesteps) AS timestep FROM latest_runs
)"""

# Weights from districts to energy hubs: null weights ignored, the last line of
# a repeated pair wins.
HUB_WEIGHTS_CTE = """
hub_weights AS (
  SELECT src_code AS region, dst_code AS hub, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY src_code, dst_code ORDER BY line_no DESC) AS rn
    FROM region_links WHERE link_kind = 'lad_uk_2016_to_energy_hub' AND weight IS NOT NULL)
  WHERE rn = 1
)"""

# National hourly demand: clean hourly energy-demand cells summed per hour.
NATIONAL_HOURLY_CTE = """
national_hourly AS (
  SELECT model_run, timestep, "interval", CAST(sum(CAST(value AS DECIMAL(38,18))) AS DOUBLE) AS total
  FROM clean_cells WHERE model = 'energy_demand' AND interval_dim = 'hourly'
  GROUP BY ALL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
