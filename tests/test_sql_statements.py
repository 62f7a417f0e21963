"""Each job with a plain-SQL statement of its result must match it on sf0.01."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import infrascope.plans
import infrascope.streaming
from compare import assert_same_rows

MODULES = ([f"infrascope.plans.{m.name}" for m in pkgutil.iter_modules(infrascope.plans.__path__)]
           + [f"infrascope.streaming.{m.name}" for m in pkgutil.iter_modules(infrascope.streaming.__path__)])


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod_name, attr[:-4].lower(), id=attr[:-4].lower())


@pytest.mark.parametrize("mod_name,job", list(_cases()))
def test_job_matches_its_sql_statement(spark, duck, root, mod_name, job):
    mod = importlib.import_module(mod_name)
    got = getattr(mod, job)(spark, root).toPandas()
    want = duck.execute(getattr(mod, job.upper() + "_SQL")).df()
    assert_same_rows(got, want)
