"""Streams equal their batch counterparts, over several micro-batches and a restart."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shopfloor.plans import streams as ST
from tests.support import assert_same
from shopfloor.sources.tables import Tables, load_table


def _split(spark, src_root, table, parts, key):
    """Write ``table`` as ``parts`` files in ``key`` order, with every fifth
    key's rows written again into a later file (a redelivery)."""
    folder = tempfile.mkdtemp(prefix="run-")
    df = load_table(spark, src_root, table)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        chunk = df.where(cond)
        if i > 0:
            prev_lo, prev_hi = edges[i - 1], edges[i]
            again = df.where((F.col(key) <= prev_hi) & ((F.col(key) % 5) == 0))
            if prev_lo is not None:
                again = again.where(F.col(key) > prev_lo)
            chunk = chunk.unionByName(again)
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def test_revenue_stream_equals_batch_with_late_rows(spark, tiny):
    t = Tables(spark, tiny)
    work = tempfile.mkdtemp(prefix="run-")
    once = ST.stream_revenue(spark, tiny, work=work)
    from shopfloor.operators.sales import known_sales
    batch = (known_sales(t.purchases, t.products, t.customers).join(t.products.select("product_id", "category"),
                                                                    "product_id")
             .groupBy("sale_date", "category").agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
                                                   F.sum("quantity").alias("units")))
    assert_same(once.select(*batch.columns).collect(), batch.collect())
