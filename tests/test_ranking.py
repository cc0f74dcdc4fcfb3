"""Exact distributed positions against a sorted brute force, with heavy ties."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopfloor.operators.ranking import add_fifths, metric_positions


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.35
        rows.append((rnd.choice([2022, 2023]), i * 3 + 1, 1 if hot else rnd.randint(1, 40),
                     Decimal("19.99") if hot else Decimal(rnd.randint(100, 99999)) / 100))
    return spark.createDataFrame(rows, "year int, customer_id bigint, frequency bigint, monetary decimal(28,2)")


def _expected(pdf: pd.DataFrame, groups, metric):
    out = {}
    for _, g in (pdf.groupby(groups) if groups else [(None, pdf)]):
        g = g.sort_values([metric, "customer_id"]).reset_index(drop=True)
        first = {}
        for k, row in enumerate(g.itertuples(), start=1):
            v = getattr(row, metric)
            first.setdefault(v, k)
            key = (tuple(getattr(row, c) for c in groups), row.customer_id)
            out[key] = (k, first[v])
    return out


@pytest.mark.parametrize("partitions", [None, 1, 5, 16])
@pytest.mark.parametrize("groups", [[], ["year"]])
def test_positions_match_brute_force(spark, partitions, groups):
    df = _data(spark)
    pos = metric_positions(df, "customer_id", ["frequency", "monetary"], groups, partitions=partitions)
    got = {}
    for r in pos.collect():
        got.setdefault(r.metric, {})[(tuple(r[c] for c in groups), r.customer_id)] = (r.k, r.min_rank)
    pdf = df.toPandas()
    for metric in ("frequency", "monetary"):
        assert got[metric] == _expected(pdf, groups, metric)


def test_fifths_match_brute_force_without_shuffling_the_rows(spark):
    df = _data(spark).union(spark.createDataFrame([(2024, 5 - i, None if i == 1 else 2, Decimal(-i)) for i in range(5)], "year int, customer_id bigint, frequency bigint, monetary decimal(28,2)"))
    df = df.join(df.groupBy("year").agg(F.count("*").alias("n")), "year").cache()
    found = add_fifths(df, "customer_id", ["frequency", "monetary"], ["year"], "n")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning" not in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]
    rows = found.collect()
    assert len(rows) == 3005
    for metric in ("frequency", "monetary"):
        for year in (2022, 2023, 2024):
            own = sorted((r for r in rows if r.year == year), key=lambda r: (r[metric] is not None, r[metric] or 0, r.customer_id))
            n = len(own)
            assert [r[f"{metric}_fifth"] for r in own] == [max(1, -(-5 * k // (n - 1))) for k in range(n)]
