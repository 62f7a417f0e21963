"""Tables that jobs write beside their result, and faults they must notice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from infrascope.plans import energy, results
from infrascope.sources.reports import parse_water_reports
from table_folders import data_root


def test_export_keeps_microseconds_in_both_formats(spark, tmp_path):
    cells = spark.sql("""select 'r' as model_run, 'x' as output_name, 2030 as timestep, 1.5D as value,
                         timestamp_ntz '2026-01-02 03:04:05.678901' as written_at""")
    results.export_outputs(cells, str(tmp_path)).collect()
    csv = results._read_export(spark, f"{tmp_path}/csv", "csv", cells).select(*cells.columns)
    assert csv.collect() == cells.collect()


def test_report_without_a_year_column_gives_null_years(spark):
    files = spark.createDataFrame([("water_reports/r/a.csv", "about\nDay, Node\n3, 1.5\n")], "path string, body string")
    rows = parse_water_reports(files).collect()
    assert [(r.year, r.day, r.node, r.value) for r in rows] == [(None, 3, "Node", 1.5)]


def test_reconciliation_notices_a_broken_conversion(spark, monkeypatch):
    convert = energy.convert_regions

    def loses_half(*args, **kwargs):
        return convert(*args, **kwargs).withColumn("value", F.col("value") / 2)

    monkeypatch.setattr(energy, "convert_regions", loses_half)
    rows = energy.reconcile_converted_totals(spark, data_root("odd")).where("abs(a_total) > 1")
    assert rows.count() and not rows.where("ok").count()
