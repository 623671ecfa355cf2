"""Every job that has a DuckDB statement gives the same rows as that statement,
on the regular tables and on the small tables full of nulls and repeats."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import tactful.plans as plans_pkg
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck_for

SCALES = ("sf0.01", "odd")
_ducks = {}


def _cases():
    cases = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"tactful.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                for scale in SCALES:
                    cases.append(pytest.param(fn, sql, scale, id=f"{name}-{scale}"))
    return cases


@pytest.mark.parametrize("job,sql,scale", _cases())
def test_job_matches_sql(spark, job, sql, scale):
    root = data_dir(scale)
    if scale not in _ducks:
        _ducks[scale] = duck_for(root)
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(_ducks[scale], sql)
    assert_same(got, want)
