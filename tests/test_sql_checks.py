"""Every job with a SQL statement of its result is compared with DuckDB.

A job ``name`` in a ``shopfloor.plans`` module is paired with the constant
``NAME_SQL`` in the same module.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import shopfloor.plans
from tests.support import assert_same, duck, duck_rows, spark_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(shopfloor.plans.__path__):
        module = importlib.import_module(f"shopfloor.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                job = getattr(module, name, None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, attr), id=name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, sf001, job, sql):
    con = duck(sf001)
    ordered = "ORDER BY" in sql.upper().split("LIMIT")[0].rsplit(")", 1)[-1]
    assert_same(spark_rows(job(spark, sf001)), duck_rows(con, sql), ordered=ordered)
