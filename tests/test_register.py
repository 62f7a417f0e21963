"""The asset register built from per-kind sources; the rows are made up for the test."""

from infrascope.operators import register as R


def test_capacity_added_in_several_years_comes_into_service_year_by_year(spark):
    rows = spark.createDataFrame(
        [(1, "H1", 2, 2020, 5.0, None, 1.0), (2, "H1", 2, 2030, 7.0, None, None), (3, "H1", 1, 2025, 2.0, None, None),
         (4, "H2", 2, None, 3.0, None, None)],
        "number long, location string, sys_layer int, year int, onshore_mw double, offshore_mw double, pv_mw double")
    register = R.renewables(rows)
    found = {r.name: (r.capacity_mw, r.build_years) for r in register.collect()}
    assert register.count() == len(found) == 12
    assert found["Onshorewind_1_H1_EH"] == (5.0, [2020]) and found["Onshorewind_2_H1_EH"] == (7.0, [2030])
    assert found["Onshorewind_3_H1_Tran"] == (2.0, [2025])
    assert found["PV_1_H1_EH"] == (1.0, [2020]) and found["PV_2_H1_EH"] == (None, [])
    assert found["Onshorewind_4_H2_EH"] == (3.0, [])
    assert {tuple(r) for r in R.plan_of(register).collect()} == {
        ("Onshorewind_1_H1_EH", 2020), ("Onshorewind_2_H1_EH", 2030), ("Onshorewind_3_H1_Tran", 2025), ("PV_1_H1_EH", 2020)}
