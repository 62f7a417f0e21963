"""What jobs shuffle, broadcast and read: work that must not grow faster than the tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from infrascope.operators.checks import quarantine
from infrascope.plans.energy import combine_energy_outputs, hourly_to_seasonal_week
from infrascope.plans.inputs import cells_by_slice
from infrascope.plans.peaks import week_peaks
from infrascope.plans.results import export_outputs, filter_run_years
from infrascope.sources import results
from infrascope.sources.results import CELL_KEYS, SLICE_KEYS, clean_cells
from infrascope.sources.tables import SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up rows of two slices; one value is written twice."""
    row = lambda year, value, day: (
        "run", "energy_demand", 0, "heat", year, "lad_uk_2016", "A", "hourly", 1, value, "GWh", datetime(2026, 1, day))
    return spark.createDataFrame([row(2020, 1.0, 1), row(2020, 2.0, 2), row(2030, 3.0, 1)], SCHEMAS["result_values"])


def test_cells_are_dealt_out_before_they_are_sorted(raw):
    before_shuffle = plan(clean_cells(raw)).rpartition("Exchange")[2]
    assert "Sort" not in before_shuffle
    assert {(r.timestep, r.value) for r in clean_cells(raw, by=SLICE_KEYS).collect()} == {(2020, 2.0), (2030, 3.0)}


def test_tasks_that_clean_grow_in_number_not_in_size(spark, root, monkeypatch):
    monkeypatch.setattr(results, "ROWS_PER_TASK", 100)
    rows = spark.read.parquet(f"{root}/result_values.parquet").count()
    assert f", {-(-rows // 100)}), REPARTITION_BY_NUM" in plan(filter_run_years(spark, root))


def test_tasks_that_clean_whole_slices_grow_in_number_too(spark, root, monkeypatch):
    monkeypatch.setattr(results, "ROWS_PER_TASK", 100)
    rows = spark.read.parquet(f"{root}/result_values.parquet").count()
    assert f", {-(-rows // 100)}), REPARTITION_BY_NUM" in plan(cells_by_slice(spark, root))


@pytest.mark.parametrize("job", [combine_energy_outputs, hourly_to_seasonal_week])
def test_cells_are_grouped_where_they_are_cleaned(spark, root, job):
    assert plan(job(spark, root)).count("Exchange") == 1


def test_week_peaks_read_the_hours_once(spark):
    hours = spark.createDataFrame([("run", 2020, 1, 5.0)], "model_run string, timestep int, interval int, total double")
    peaks = week_peaks(hours)
    assert plan(peaks).count("ExistingRDD") == 1
    assert sorted(r.peak for r in peaks.collect()) == [0.0] * (peaks.count() - 1) + [5.0]


def test_export_reads_stored_cells(raw, tmp_path):
    counts = export_outputs(clean_cells(raw), str(tmp_path))
    assert "ExistingRDD" not in plan(counts)
    assert {(r.timestep, r.format, r.rows) for r in counts.collect()} == {(y, f, 1) for y in (2020, 2030) for f in ("parquet", "csv")}


def test_violations_are_not_broadcast(spark, raw, tmp_path):
    raw.where("timestep = 2030").select(*CELL_KEYS).write.parquet(str(tmp_path / "violations"))
    _, bad = quarantine(raw, spark.read.parquet(str(tmp_path / "violations")))
    assert "Broadcast" not in plan(bad)
    assert [r.timestep for r in bad.collect()] == [2030]
