"""Jobs without a SQL statement of their result: their laws over the stored tables, and small cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shopfloor.operators import maintenance as M
from shopfloor.plans import maintenance, segments
from shopfloor.sources.snapshots import restore_preview
from shopfloor.sources.tables import Tables
from tests.support import assert_same, spark_rows


def test_catalogue_history_ends_in_the_new_catalogue(spark, tiny):
    history = maintenance.catalogue_history(spark, tiny)
    current = history.where("to_seq is null").select("product_id", *M.PRODUCT_FIELDS)
    assert_same(spark_rows(current), spark_rows(maintenance.apply_product_changes(spark, tiny)))
    rows = {(r.product_id, r.version): r for r in history.collect()}
    assert all(r.version == 1 or r.from_seq == rows[r.product_id, r.version - 1].to_seq for r in rows.values())


def test_catalogue_history_of_one_product(spark):
    # Made-up catalogue edits: an update, one without a name, a delete and an update after it.
    fields = "name string, category string, price decimal(18,2), stock bigint, description string"
    products = spark.createDataFrame([(1, "a", "x", None, 1, None)], f"product_id bigint, {fields}").withColumn("price", F.lit(2).cast("decimal(18,2)"))
    changes = spark.createDataFrame(
        [(1, "update", 1, "b"), (2, "update", 1, ""), (3, "delete", 1, None), (4, "update", 1, "c"), (5, "insert", None, "d"), (6, "update", 2, "e")],
        "seq bigint, op string, product_id bigint, name string").selectExpr(
        "*", "'x' as category", "cast(1 as decimal(18,2)) as price", "1L as stock", "cast(null as string) as description")
    found = M.catalogue_history(products, changes).select("product_id", "version", "name", "from_seq", "to_seq")
    assert_same(spark_rows(found), [(1, 1, "a", None, 1), (1, 2, "b", 1, 3), (2, 1, "d", 5, 6), (2, 2, "e", 6, None)])


def test_reorders_follow_the_posted_sales(spark, tiny):
    advice = maintenance.post_sales_and_reorder(spark, tiny).collect()
    stock = {r.product_id: r.stock for r in Tables(spark, tiny).products.collect()}
    assert advice and len({r.product_id for r in advice}) == len(advice)
    assert all(r.current_stock + r.posted_units == stock[r.product_id] for r in advice)
    assert any(r.posted_units for r in advice)


def test_repurchase_probability_beats_a_constant(spark, sf001):
    day = dt.date(2024, 9, 30)
    t = Tables(spark, sf001)
    known = t.purchases.join(t.products, "product_id", "left_semi").join(t.customers, "customer_id", "left_semi")
    buys: dict[int, list] = {}
    for r in known.select("customer_id", "sale_date").collect():
        buys.setdefault(r.customer_id, []).append(r.sale_date)

    def back(start):
        return {c: float(any(start < d <= start + dt.timedelta(days=90) for d in days)) for c, days in buys.items() if min(days) <= start}

    chance = {r.customer_id: r.probability for r in segments.repurchase_probability(spark, sf001).collect()}
    truth = back(day)
    assert chance.keys() == truth.keys()
    p, y = np.array([chance[c] for c in truth]), np.array(list(truth.values()))
    constant = np.mean(list(back(day - dt.timedelta(days=90)).values()))
    yes, no = p[y == 1], p[y == 0]
    better = (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2
    assert better >= 0.6 and ((p - y) ** 2).mean() < ((constant - y) ** 2).mean(), (better, ((p - y) ** 2).mean(), ((constant - y) ** 2).mean())


def test_restore_preview_names_each_difference(spark):
    saved = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 6)], "id bigint, name string, age int")
    live = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", 7)], "id bigint, name string, age int")
    assert_same(spark_rows(restore_preview({"people": saved}, {"people": live})),
                [("people", 2, "revert", ["age", "name"]), ("people", 3, "return", []), ("people", 4, "remove", [])])
