"""Physical plan properties: pushed filters, pruned columns, no global windows,
Python only where a sequential fold, a sketch or a system of equations needs it."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from shopfloor.plans import dashboard

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(module_names):
    for m in module_names:
        module = importlib.import_module(f"shopfloor.plans.{m}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                yield pytest.param(fn, id=f"{m}.{name}")


def test_date_range_and_columns_reach_the_scan(spark, tiny):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(dashboard.top_products_by_revenue(spark, tiny))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan and "LessThanOrEqual(sale_date,2024-12-31)" in plan
    assert "EqualTo(category,Kitchen)" in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and not any("description" in s or "created_at" in s for s in scans)


def test_sales_detail_neither_sends_all_customers_to_each_task_nor_sorts_sales(spark, tiny):
    plan = _plan(dashboard.sales_detail(spark, tiny))
    assert plan.count("ShuffledHashJoin") == 2 and "Broadcast" not in plan and "Sort" not in plan
