"""Physical plans: filters reach the Parquet scan, unused columns are not
read, mapping tables are broadcast, and Python runs only where polygons are
clipped."""

from __future__ import annotations

import pytest

from infrascope.operators.joins import small
from infrascope.plans import energy, results


def plan_of(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_output_filters_reach_the_scan(spark, root):
    plan = plan_of(results.slice_outputs(spark, root))
    assert "StringStartsWith(output_name,elec_gen_)" in plan
    assert "EqualTo(interval_dim,seasonal_week)" in plan


def test_model_filters_reach_the_scan(spark, root):
    plan = plan_of(energy.coincident_peak(spark, root))
    assert "EqualTo(model,energy_demand)" in plan and "EqualTo(interval_dim,hourly)" in plan


def test_unused_columns_are_not_read(spark, root):
    plan = plan_of(results.derive_dimension(spark, root))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "region_dim" in scan and "written_at" not in scan and "value" not in scan


def test_link_weights_are_broadcast(spark, root):
    plan = plan_of(energy.convert_regions_by_weights(spark, root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [energy.energy_coupling_chain, energy.peak_period, results.validate_results,
                                 ])
def test_no_python_in_the_plan(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_only_tables_of_few_bytes_are_broadcast(spark):
    rows = spark.range(4).selectExpr("id", "repeat('x', 1000) as name", "array(id) as ids", "map('k', id) as props")
    for table, most, hinted in ((rows, 3000, False), (rows, 6000, True), (rows.limit(0), 0, True)):
        assert ("ResolvedHint" in small(table, most)._jdf.queryExecution().analyzed().toString()) == hinted
