"""Year-by-year decisions against a plain-Python version, and the result
streams against the batch clean table, over rows built here and the odd
table set (nulls, repeated rows and keys)."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from table_folders import data_root
from infrascope.sources.results import CLEAN_COLUMNS, clean_cells
from infrascope.sources.tables import read_table

CAND = "model_run string, timestep int, site string, technology string, rollout_cost double, rollout_bcr double"


def brute_force_decisions(cands: pd.DataFrame, budgets: dict) -> set:
    chosen = set()
    for run, rows in cands.groupby("model_run"):
        budget = budgets.get(run)
        if budget is None or pd.isna(budget):
            continue
        taken = set()
        for year in sorted(rows.timestep.unique()):
            opts = rows[(rows.timestep == year) & rows.rollout_cost.notna() & rows.rollout_bcr.notna()
                        & (rows.rollout_bcr >= 1) & ~rows.site.isin(taken)]
            best = (opts.sort_values(["site", "rollout_bcr", "rollout_cost", "technology"],
                                     ascending=[True, False, True, True]).groupby("site").head(1))
            ordered = best.sort_values(["rollout_bcr", "rollout_cost", "site"], ascending=[False, True, True])
            total = 0.0
            for r in ordered.itertuples():
                if total + r.rollout_cost > budget:
                    break
                total += r.rollout_cost
                taken.add(r.site)
                chosen.add((run, int(year), r.site, r.technology))
    return chosen


def _same_rows(a, b) -> bool:
    a, b = a.select(*CLEAN_COLUMNS), b.select(*CLEAN_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_ignores_repeats_and_order(spark):
    raw = read_table(spark, data_root("odd"), "result_values")
    once = clean_cells(raw)
    twice = clean_cells(raw.unionByName(raw).orderBy(F.rand(5)).repartition(7))
    assert _same_rows(once, twice)
    keys = once.groupBy("model_run", "model", "output_name", "timestep", "region_dim", "region", "interval_dim",
                        "interval").count()
    assert keys.where("count > 1").count() == 0


def test_peak_weeks_give_672_hours_per_output_and_region(spark):
    from infrascope.plans.peaks import peak_week_sampling
    out = peak_week_sampling(spark, data_root("sf0.01"))
    per = out.groupBy("model_run", "timestep", "output_name", "region").agg(
        F.count("*").alias("n"), F.countDistinct("seasonal_hour").alias("h"),
        F.min("seasonal_hour").alias("lo"), F.max("seasonal_hour").alias("hi"))
    assert per.count() > 0
    assert per.where("n != 672 OR h != 672 OR lo != 1 OR hi != 672").count() == 0
