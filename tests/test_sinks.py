"""Writers: no-clobber exports, the wide simulator CSV, idempotent slice
upserts and the validation quarantine, on rows built here."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from infrascope.operators.checks import cell_violations, quarantine
from infrascope.plans.results import annual_national_totals, export_outputs, wide_layout, write_wide_csv
from infrascope.sources.results import CLEAN_COLUMNS, clean_cells
from infrascope.sources.tables import SCHEMAS

T0 = datetime.datetime(2026, 1, 1)
T1 = datetime.datetime(2026, 5, 1)


def raw_rows(spark, rows):
    """Result rows (model_run, output, timestep, region, interval, value, unit, written_at, decision)."""
    full = [(r, "energy_demand", d, o, t, "lad_uk_2016", reg, "hourly", i, v, u, w)
            for r, o, t, reg, i, v, u, w, d in rows]
    return spark.createDataFrame(full, SCHEMAS["result_values"])


def test_export_no_clobber_keeps_existing_slices(spark):
    cells = clean_cells(raw_rows(spark, [("r1", "x", 2020, "A", 1, 1.0, "GWh", T0, 0),
                                         ("r1", "y", 2020, "A", 1, 2.0, "GWh", T0, 0)]))
    out = tempfile.mkdtemp(prefix="export-")
    first = {(r.output_name, r.format): r.rows for r in export_outputs(cells, out).collect()}
    assert first == {("x", "parquet"): 1, ("x", "csv"): 1, ("y", "parquet"): 1, ("y", "csv"): 1}
    before = sorted(glob.glob(f"{out}/parquet/**/*.parquet", recursive=True))
    changed = clean_cells(raw_rows(spark, [("r1", "x", 2020, "A", 1, 9.0, "GWh", T1, 0),
                                           ("r1", "z", 2020, "A", 1, 3.0, "GWh", T1, 0)]))
    second = {(r.output_name, r.format): r.rows for r in export_outputs(changed, out, no_clobber=True).collect()}
    assert second == {("z", "parquet"): 1, ("z", "csv"): 1}
    after = set(glob.glob(f"{out}/parquet/**/*.parquet", recursive=True))
    assert set(before) <= after
    kept = spark.read.parquet(f"{out}/parquet").where("output_name = 'x'").first()
    assert kept.value == 1.0
    csv = spark.read.option("header", True).csv(f"{out}/csv")
    assert csv.count() == 3


def test_wide_csv_layout(spark):
    cells = spark.createDataFrame([("r1", 2030, 1, "B", 1.5), ("r1", 2030, 2, "A", None), ("r1", 2030, 2, "B", 2.0)],
                                  "model_run string, timestep int, interval int, region string, value double")
    members = spark.createDataFrame([("B",), ("A",), ("C",)], "region string")
    long = wide_layout(cells, members, ["model_run", "timestep", "interval"])
    assert {(r.interval, r.region, r.position) for r in long.collect()} == {
        (i, m, p) for i in (1, 2) for m, p in (("A", 1), ("B", 2), ("C", 3))}
    out = tempfile.mkdtemp(prefix="wide-")
    write_wide_csv(long, out, ["model_run", "timestep"])
    files = glob.glob(os.path.join(out, "model_run=r1", "timestep=2030", "part-*"))
    lines = [ln for f in files for ln in open(f).read().splitlines() if ln]
    assert lines[0] == "interval,A,B,C"
    assert lines[1] == "1,NaN,1.500000000000000,NaN"
    assert lines[2] == "2,NaN,2.000000000000000,NaN"


def _cells(df):
    return sorted(tuple(r) for r in df.select(*CLEAN_COLUMNS).collect())


def test_violations_and_quarantine(spark):
    # Made-up rows: a repeated row, a rewrite, a null, a negative, an unknown region, a bad hour, an untimed year.
    raw = raw_rows(spark, [
        ("r1", "x", 2020, "A", 1, 1.0, "GWh", T0, 0), ("r1", "x", 2020, "A", 1, 1.0, "GWh", T0, 0),
        ("r1", "x", 2020, "A", 2, 1.0, "GWh", T0, 0), ("r1", "x", 2020, "A", 2, 3.0, "GWh", T1, 0),
        ("r1", "x", 2020, "A", 3, float("nan"), "GWh", T0, 0), ("r1", "x", 2020, " a ", 4, -1.0, "GWh", T0, 0),
        ("r1", "x", 2020, "Z", 5, 1.0, "GWh", T0, 0), ("r1", "x", 2020, "A", 9000, 1.0, "GWh", T0, 0),
        ("r1", "x", 2025, "A", 1, 1.0, "GWh", T0, 0), ("r1", "x", 2020, "A", 6, 1.0, "GWh", T0, 0)])
    members = spark.createDataFrame([("lad_uk_2016", "A")], "region_dim string, region string")
    years = spark.createDataFrame([("r1", 2020)], "model_run string, timestep int")
    v = cell_violations(raw, members, years)
    got = {(r.check, r.timestep, r.region, r.interval, r.n) for r in v.collect()}
    assert got == {("duplicate_row", 2020, "A", 1, 2), ("rewritten", 2020, "A", 2, 2), ("null_value", 2020, "A", 3, 1),
                   ("negative_value", 2020, "A", 4, 1), ("unknown_region", 2020, "Z", 5, 1),
                   ("bad_interval", 2020, "A", 9000, 1), ("untimed_year", 2025, "A", 1, 1)}
    kept, bad = quarantine(raw, v)
    assert kept.select("interval").distinct().collect() == [(6,)]
    assert bad.count() == raw.count() - 1
    assert kept.where(F.col("region") == "A").count() == 1
