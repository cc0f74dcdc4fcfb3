"""Batch maintenance against one-change-at-a-time simulations in plain Python."""

from __future__ import annotations

import pandas as pd
import pytest
from shopfloor.operators import maintenance as M
from shopfloor.sources.tables import Tables
from tests.conftest import data_root


def _blank(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v == ""


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def simulate_products(products: pd.DataFrame, changes: pd.DataFrame) -> dict:
    table = {int(r.product_id): (r["name"], r.category, r.price, int(r.stock), _none(r.description))
             for _, r in products.iterrows()}
    next_id = max(table) if table else 0
    for _, c in changes.sort_values("seq").iterrows():
        if c.op in ("insert", "update"):
            ok = (not _blank(c["name"]) and not _blank(c.category) and _none(c.price) is not None
                  and c.price >= 0.01 and not pd.isna(c.stock) and c.stock >= 0)
            if not ok:
                continue
            values = (c["name"], c.category, c.price, int(c.stock), _none(c.description))
            if c.op == "insert":
                next_id += 1
                table[next_id] = values
            elif not pd.isna(c.product_id) and int(c.product_id) in table:
                table[int(c.product_id)] = values
        elif c.op == "delete" and not pd.isna(c.product_id):
            table.pop(int(c.product_id), None)
    return table


def simulate_customers(customers: pd.DataFrame, edits: pd.DataFrame) -> dict:
    fields = ["name", "email", "phone", "address", "gender", "age"]
    table = {int(r.customer_id): tuple(_none(r[f]) for f in fields) for _, r in customers.iterrows()}
    held = {}
    for cid, v in table.items():
        held.setdefault(v[1], set()).add(cid)
    claimed, created = {}, {}
    next_id = max(table) if table else 0
    for _, e in edits.sort_values("seq").iterrows():
        if e.op not in ("insert", "update", "delete"):
            continue
        if e.op == "delete":
            if not pd.isna(e.customer_id):
                table.pop(int(e.customer_id), None)
            continue
        age = _none(e.age)
        ok = (not _blank(e["name"]) and not _blank(e.email)
              and (_none(e.gender) is None or e.gender in ("Male", "Female", "Other"))
              and (age is None or 1 <= age <= 120))
        if not ok:
            continue
        if e.op == "update":
            if pd.isna(e.customer_id) or int(e.customer_id) not in table:
                continue
            who = int(e.customer_id)
        else:
            who = ("new", int(e.seq))
        others = held.get(e.email, set()) - ({who} if isinstance(who, int) else set())
        if others:
            continue
        person = created.get(who, who)
        if e.email in claimed and claimed[e.email] != person:
            continue
        claimed.setdefault(e.email, person)
        values = tuple(_none(e[f]) for f in fields)
        if e.op == "insert":
            next_id += 1
            table[next_id] = values
            created[next_id] = who
        else:
            table[who] = values
    return table


def _rows(df, key):
    return {int(r[key]): tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_batch_matches_sequential_application(spark, scale):
    import os
    root = data_root(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, root)
    result, rejected = M.apply_product_changes(t.products, t.product_changes)
    got = {k: (v[0], v[1], float(v[2]), int(v[3]), v[4]) for k, v in _rows(result, "product_id").items()}
    expected = simulate_products(t.products.toPandas(), t.product_changes.toPandas())
    expected = {k: (v[0], v[1], float(v[2]), v[3], v[4]) for k, v in expected.items()}
    assert got == expected
    assert rejected.where("seq IS NULL").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_batch_matches_sequential_application(spark, scale):
    import os
    root = data_root(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, root)
    result, _ = M.apply_customer_edits(t.customers, t.customer_edits)
    got = _rows(result, "customer_id")
    expected = simulate_customers(t.customers.toPandas(), t.customer_edits.toPandas())
    assert got == expected


def simulate_admission(valid: pd.DataFrame, stock: dict) -> dict:
    left, out = dict(stock), {}
    for _, r in valid.sort_values("seq").iterrows():
        s = left[r.product_id]
        ok = s >= r.quantity
        out[int(r.seq)] = (bool(ok), int(s))
        if ok:
            left[r.product_id] = s - r.quantity
    return out


def test_reversal_ignores_repeated_and_unknown_ids(spark):
    sales = spark.createDataFrame([(1, 7, 3), (2, 7, 2)], "sale_id bigint, product_id bigint, quantity bigint")
    products = spark.createDataFrame([(7, 5)], "product_id bigint, stock bigint")
    ids = spark.createDataFrame([(1,), (1,), (99,)], "sale_id bigint")
    remaining, new_products, gained = M.reverse_sales(sales, products, ids)
    assert [r.sale_id for r in remaining.collect()] == [2]
    assert new_products.collect()[0].stock == 8
    assert [(r.product_id, r.restored_units, r.stock) for r in gained.collect()] == [(7, 3, 8)]
