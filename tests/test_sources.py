"""Readers of the model's file formats, on small files written here."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import types as T
from infrascope.sources.files import (
    read_asset_records, read_population_records, read_results, read_variable)


def test_read_results_from_path_layout(spark):
    root = tempfile.mkdtemp(prefix="results-")
    files = {
        ("run_a", "energy_demand", 0, "gas", 2020): pd.DataFrame(
            {"lad_uk_2016": ["E1", "E2"], "hourly": [1, 2], "gas": [1.5, 2.5]}),
        ("run_a", "energy_demand", 1, "gas", 2020): pd.DataFrame(
            {"lad_uk_2016": ["E1"], "hourly": [1], "gas": [1.75]}),
        ("run_b", "water_supply", 0, "reservoir_storage", 2030): pd.DataFrame(
            {"water_zone": ["Z"], "daily": [365], "reservoir_storage": [10.0]}),
    }
    for (run, model, dec, out, year), pdf in files.items():
        folder = os.path.join(root, run, model, f"decision_{dec}")
        os.makedirs(folder, exist_ok=True)
        pdf.to_parquet(os.path.join(folder, f"output_{out}_timestep_{year}.parquet"), index=False)
    rows = {tuple(r) for r in read_results(spark, root).collect()}
    assert rows == {
        ("run_a", "energy_demand", 0, "gas", 2020, "lad_uk_2016", "E1", "hourly", 1, 1.5),
        ("run_a", "energy_demand", 0, "gas", 2020, "lad_uk_2016", "E2", "hourly", 2, 2.5),
        ("run_a", "energy_demand", 1, "gas", 2020, "lad_uk_2016", "E1", "hourly", 1, 1.75),
        ("run_b", "water_supply", 0, "reservoir_storage", 2030, "water_zone", "Z", "daily", 365, 10.0)}
    only_b = read_results(spark, root, runs=["run_b"])
    assert only_b.count() == 1
    for chosen, count in (({"years": [2020]}, 3), ({"models": ["water_supply"]}, 1), ({"outputs": ["gas"], "years": [2020, 2030]}, 3),
                          ({"runs": ["run_a", "run_b"], "models": ["energy_demand", "a,{b}*"]}, 3)):
        assert read_results(spark, root, **chosen).count() == count
    with pytest.raises(FileNotFoundError):
        read_results(spark, root, runs=["run_a"], years=[2030])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_runs_of_one_output_may_use_different_dimensions(spark, fmt):
    root = tempfile.mkdtemp(prefix="results-")
    for run, region_dim, interval_dim, region in [("run_a", "lad_uk_2016", "hourly", "E1"),
                                                  ("run_b", "energy_hub", "seasonal_week", "7")]:
        folder = os.path.join(root, run, "energy_demand", "decision_0")
        os.makedirs(folder)
        pdf = pd.DataFrame({region_dim: [region, region], interval_dim: [1, 2], "gas": [1.5, None]})
        path = os.path.join(folder, f"output_gas_timestep_2020.{fmt}")
        pdf.to_csv(path, index=False) if fmt == "csv" else pdf.to_parquet(path, index=False)
    rows = {tuple(r)[5:] for r in read_results(spark, root, fmt).collect()}
    assert rows == {("lad_uk_2016", "E1", "hourly", 1, 1.5), ("lad_uk_2016", "E1", "hourly", 2, None),
                    ("energy_hub", "7", "seasonal_week", 1, 1.5), ("energy_hub", "7", "seasonal_week", 2, None)}


def test_read_variable_with_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="variable-")
    path = os.path.join(folder, "fuel.csv")
    with open(path, "w") as f:
        f.write("timestep,fuel_price_electricity\n2015,10.5\n2020,\n2025,not a number\n")
    spec = T.StructType([T.StructField("timestep", T.IntegerType()),
                         T.StructField("fuel_price_electricity", T.DoubleType())])
    got = sorted(tuple(r) for r in read_variable(spark, path, spec).collect())
    assert got == [(2015, 10.5), (2020, None), (2025, None)]


def test_population_records(spark):
    folder = tempfile.mkdtemp(prefix="pop-")
    for year in (2015, 2016):
        with open(os.path.join(folder, f"oa_population_{year}.json"), "w") as f:
            json.dump([{"oa": "E001", "total_population": 10.9, "year": year},
                       {"oa": "E002", "total_population": 3, "year": year}], f)
    got = sorted(tuple(r) for r in read_population_records(spark, folder).collect())
    assert got == [("E001", 10, 2015), ("E001", 10, 2016), ("E002", 3, 2015), ("E002", 3, 2016)]


def test_asset_records(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    with open(os.path.join(folder, "lines.csv"), "w") as f:
        f.write("name,capacity_value,location\nl1,10,bus_1\nl2,,bus_2\n")
    got = read_asset_records(spark, os.path.join(folder, "lines.csv"), columns=["name", "location", "missing"])
    assert sorted(tuple(r) for r in got.collect()) == [("l1", "bus_1", None), ("l2", "bus_2", None)]
