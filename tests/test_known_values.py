"""Known values and laws of the column functions and small operators, on rows
built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from infrascope.operators.assets import capital_recovery_factor
from infrascope.operators.convert import convert_regions, hours_to_seasonal_week
from infrascope.operators.reshape import melt_wide, pivot_wide

# Every interval id with its (season, day, period), counted up.
INTERVAL_IDS = dict(enumerate(((s, d, p) for s in range(1, 5) for d in range(1, 8) for p in range(1, 25)), 1))


def test_capital_recovery_and_levelised_cost(spark):
    df = spark.createDataFrame([(10.0, 30.0)], "n10 double, n30 double")
    r = df.select(capital_recovery_factor(0.0, F.col("n10")).alias("a"),
                  capital_recovery_factor(0.07, F.col("n30")).alias("b")).first()
    assert math.isclose(r.a, 0.1)
    assert math.isclose(r.b, 0.08058640, rel_tol=1e-7)
    lcoe = 1000 * r.b / (8760 * 0.8 * 1)
    assert math.isclose(lcoe, 0.011499201414256734, rel_tol=1e-12)


def test_region_conversion_conserves_totals(spark):
    cells = spark.createDataFrame([("a", 1, 10.0), ("b", 1, 5.0), ("a", 2, 1.0)],
                                  "region string, interval int, value double")
    w = spark.createDataFrame([("A", "h1", 0.25), ("A", "h2", 0.75), ("B", "h2", 1.0)],
                              "src string, dst string, weight double")
    cells = cells.withColumn("region", F.upper("region"))
    out = convert_regions(cells, w, keys=["interval"], target="hub")
    got = {(r.interval, r.hub): r.value for r in out.collect()}
    assert got == {(1, "h1"): 2.5, (1, "h2"): 12.5, (2, "h1"): 0.25, (2, "h2"): 0.75}
    assert math.isclose(sum(got.values()), 16.0)


def test_seasonal_week_mean_keeps_a_constant(spark):
    hours = spark.range(1, 8761).select(F.lit("r").alias("region"), F.col("id").cast("int").alias("interval"),
                                        F.lit(3.5).alias("value"))
    out = hours_to_seasonal_week(hours, ["region"]).collect()
    assert len(out) == 672
    assert all(math.isclose(r.value, 3.5) for r in out)


def test_melt_undoes_pivot(spark):
    rows = [("k1", "x", 1.0), ("k1", "y", 2.0), ("k2", "x", None), ("k2", "y", 4.0)]
    df = spark.createDataFrame(rows, "k string, dim string, value double")
    wide = pivot_wide(df, ["k"], "dim", ["x", "y"], how="mean")
    back = melt_wide(wide, ["k"], ["x", "y"], "dim")
    assert sorted(back.collect()) == sorted(df.collect())


def test_recode_buckets_or_fails(spark):
    from infrascope.operators.reshape import recode
    df = spark.createDataFrame([("ccgt",), ("coal",), ("solar",), (None,)], "t string")
    mapping = {"ccgt": "fossil", "coal": "fossil"}
    got = sorted((r.t, r.g) for r in recode(df, "t", mapping, out="g", default="Other").collect()
                 if r.t is not None)
    assert got == [("ccgt", "fossil"), ("coal", "fossil"), ("solar", "Other")]
    with pytest.raises(Exception):
        recode(df, "t", mapping, fail_unknown=True).collect()


def test_constrained_correction_factors(spark):
    from infrascope.plans.energy import CONSTRAINED_CORRECTION, correction_factor
    names = ["residential_electricity_heat_pump", "service_electricity", "residential_gas_boiler",
             "industry_gas_district_chp", "service_gas_non_heating", "residential_biomass"]
    df = spark.createDataFrame([(n,) for n in names], "output_name string")
    got = {r.output_name: r.f for r in df.select("output_name", correction_factor(
        "output_name", CONSTRAINED_CORRECTION).alias("f")).collect()}
    assert got == {names[0]: 1.5, names[1]: 0.9, names[2]: 0.8, names[3]: 0.5, names[4]: 0.7, names[5]: None}


def test_interval_conversions_conserve_or_spread(spark):
    from infrascope.operators.convert import average_day_to_seasonal_week, hours_to_seasonal_week_total
    hours = spark.range(1, 8761).select(F.lit("r").alias("region"), F.col("id").cast("int").alias("interval"),
                                        (F.col("id") % 24).cast("double").alias("value"))
    total = hours_to_seasonal_week_total(hours, ["region"])
    assert total.count() == 672
    assert math.isclose(total.agg(F.sum("value")).first()[0], hours.agg(F.sum("value")).first()[0])
    day = spark.range(1, 25).select(F.lit("r").alias("region"), F.col("id").cast("int").alias("interval"),
                                    (F.col("id") * 10.0).alias("value"))
    weeks = {r.member: r.value for r in average_day_to_seasonal_week(day, ["region"]).collect()}
    assert sorted(weeks) == list(range(1, 673))
    assert all(weeks[m] == ((m - 1) % 24 + 1) * 10.0 for m in weeks)


def test_gas_flows_to_volumes(spark):
    from infrascope.operators.convert import GW_PER_MCM, gas_gw_to_mcm
    df = spark.createDataFrame([(GW_PER_MCM * 2, "GW")], "value double, unit string")
    r = gas_gw_to_mcm(df).first()
    assert math.isclose(r.value, 2.0) and r.unit == "mcm"


def test_next_listed_year_of_each_run(spark):
    import datetime

    from infrascope.operators.config import next_run_year
    from infrascope.sources.tables import SCHEMAS
    rows = [("r1", "s", [2030, 2015, 2030, None], {}, [], None, None, None, "first", datetime.datetime(2026, 1, 1)),
            ("r1", "s", [2015, 2020], {}, [], None, None, None, "older", datetime.datetime(2025, 1, 1))]
    rc = spark.createDataFrame(rows, SCHEMAS["run_config"])
    got = sorted((r.timestep, r.next_year) for r in next_run_year(rc).collect())
    assert got == [(2015, 2030), (2030, None)]


def test_one_to_one_replacement(spark):
    from infrascope.operators.sectors import replace_values
    template = spark.createDataFrame([("n1", "node", 0.0), ("n2", "node", 0.0), ("n3", "node", 0.0)],
                                     "node string, kind string, demand double")
    values = spark.createDataFrame([("n1", 5.0), ("n2", 7.0)], "node string, demand double")
    got = sorted(tuple(r) for r in replace_values(template, values, ["node"], "demand").collect())
    assert got == [("n1", "node", 5.0), ("n2", "node", 7.0)]
    twice = values.union(spark.createDataFrame([("n1", 6.0)], "node string, demand double"))
    with pytest.raises(Exception):
        replace_values(template, twice, ["node"], "demand").collect()


def test_missing_outputs_mark_hubs_and_nodes_as_incomplete(spark):
    from infrascope.operators.convert import regions_and_hours_to_seasonal_week
    from infrascope.operators.summarise import combine_variables
    from infrascope.plans.energy import remap_to_gas_nodes
    cells = spark.createDataFrame([("A", 1, "x", 14.0), ("A", 1, "y", 14.0), ("B", 1, "x", 28.0)],
                                  "region string, interval int, output_name string, value double")
    both = combine_variables(cells, {"total": ["x", "y"]}, keys=["region", "interval"])
    weights = spark.createDataFrame([("A", "H1", 1.0), ("A", "H2", 0.5), ("B", "H2", 1.0)], "src string, dst string, weight double")
    hubs = regions_and_hours_to_seasonal_week(both, weights, ["output_name"], complete="complete")
    assert {(r.hub, r.member, r.value, r.complete) for r in hubs.collect()} == {("H1", 1, 2.0, True), ("H2", 1, 3.0, False)}
    shares = spark.createDataFrame([("H1", "N1", 1.0), ("H2", "N2", 1.0)], "src string, dst string, weight double")
    nodes = spark.createDataFrame([("N1",), ("N2",), ("N3",)], "gas_node string")
    got = remap_to_gas_nodes(hubs.withColumnRenamed("hub", "region"), shares, nodes, ["member"], complete="complete")
    assert {(r.gas_node, r.value, r.complete) for r in got.collect()} == {("N1", 2.0, True), ("N2", 3.0, False), ("N3", 0.0, True)}
