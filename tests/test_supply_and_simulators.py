"""Investment plans, grid islands, calendars, simulator files and corner cases
of scenario jobs, against plain versions and worked examples made up here."""

from __future__ import annotations

import datetime
import glob
import os
import random

import pytest

from infrascope.operators.networks import islands
from infrascope.plans import simulators, telecoms
from infrascope.sources.tables import SCHEMAS


def tables(spark, folder, **rows):
    """A folder with these tables; rows are dicts of the columns that matter."""
    for name, found in rows.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in found], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run(name, years, **more):
    return {"model_run": name, "timesteps": years, "created_at": datetime.datetime(2026, 1, 1), "description": "", **more}


# investments

def plan_by_loop(runs, options):
    out = []
    for name, strategy, money in runs:
        left = sorted((cost, n) for s, n, cost in options if s == strategy)
        for year, amount in money:
            spent, rank = 0, 0
            while left and spent + left[0][0] <= amount:
                cost, n = left.pop(0)
                spent, rank = spent + cost, rank + 1
                out.append((name, n, year, float(cost), rank, float(amount - spent)))
    return sorted(out)


# grid

def test_islands_equal_a_search_from_every_place(spark):
    r = random.Random(9)
    places = [(y, f"p{i:03}") for y in (1, 2) for i in range(80)]
    lines = [(y, f"p{i:03}", f"p{i + 1:03}") for y in (1, 2) for i in range(0, 40) if i != 17 + y] + [(y, f"p{r.randrange(45, 80):03}", f"p{r.randrange(45, 80):03}") for y in (1, 2) for _ in range(15)]
    got = {(x.y, x.place): x.island for x in islands(
        spark.createDataFrame(places, "y int, place string"), spark.createDataFrame(lines, "y int, a string, b string"), ["y"]).collect()}
    want = {p: p[1] for p in places}
    for _ in places:
        for y, a, b in lines:
            want[y, a] = want[y, b] = min(want[y, a], want[y, b])
    assert got == want


# calendars


# simulator inputs

def test_transport_files_have_the_previous_year_first(spark, tmp_path):
    def row(variable, region, year, value):
        return {"variant": "v", "variable": variable, "region_dim": "lad_uk_2016", "region": region, "timestep": year, "value": value}

    root = tables(
        spark, tmp_path / "in", run_config=[run("r", [2020, 2015], scenarios={"population": "v"}), run("none", [2015])],
        region_members=[{"region_dim": "lad_uk_2016", "region_code": c} for c in ("B", "A", "C")],
        scenario_values=[row("population", "A", 2015, 10.9), row("population", "A", 2020, 12.0), row("population", "A", 2020, 13.9),
                         row("population", "B", 2020, 7.0), row("gva_per_head", "A", 2015, 1.5)])
    found = {(r.timestep, r.region): tuple(r)[3:] for r in simulators.transport_simulator_inputs(spark, root).collect()}
    assert found == {(2015, "A"): (10, None, 10, 1.5, None, 1.5), (2020, "A"): (12, 10, 10, None, 1.5, 1.5),
                     (2015, "B"): (None,) * 6, (2020, "B"): (7, None, None, None, None, None),
                     (2015, "C"): (None,) * 6, (2020, "C"): (None,) * 6}
    newest = max(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/transport_inputs-*"), key=os.path.getmtime)
    read = {y: open(glob.glob(f"{newest}/population/model_run=r/timestep={y}/part*")[0]).read().split() for y in (2015, 2020)}
    assert read == {2015: ["year,A,B,C", "2015,10,NaN,NaN"], 2020: ["year,A,B,C", "2015,10,NaN,NaN", "2020,12,7,NaN"]}


def test_spare_capacity_does_not_serve_other_areas(spark):
    people = spark.createDataFrame([("v", 2020, "A", 100_000.0), ("v", 2025, "A", None), ("v", 2020, "B", 5.0)], "variant string, timestep int, region string, population double")
    areas = spark.createDataFrame([("A", 50, 5000.0), ("A", 25, 100.0), ("A", 25, None), ("B", 5, None)], "region string, population long, capacity_mbps double")
    found = {(r.timestep, r.region): tuple(r)[3:] for r in telecoms.demand_against_capacity(people, areas).collect()}
    # Each person needs 0.008 Mbps: 400 and 200 in the two areas of known capacity.
    assert found == {(2020, "A"): (pytest.approx(0.6), 5.1, pytest.approx(0.1), 1), (2025, "A"): (None, 5.1, None, None)}


# corner cases of scenario jobs
