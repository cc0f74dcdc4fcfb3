"""Jobs over tables stored as folders, in any file order, and after a broken first load."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import maintenance as M
from shopfloor.operators.approx import approx_quintile_scores
from shopfloor.plans import streams
from shopfloor.sources import snapshots
from shopfloor.sources.snapshots import compare_store, seed_tables
from shopfloor.sources.tables import Tables
from tests.support import assert_same, spark_rows


@pytest.fixture(scope="module")
def as_folders(spark, tiny):
    """The same tables, each log split into four part files, newest rows first and copies in the last file."""
    root = tempfile.mkdtemp(prefix="run-")
    for name in ("products", "customers", "users", "roles", "permissions", "role_permissions", "purchases", "sale_requests"):
        getattr(Tables(spark, tiny), name).write.parquet(f"{root}/{name}.parquet")
    log = Tables(spark, tiny).access_requests
    late = log.orderBy(F.desc("requested_at")).repartitionByRange(4, F.desc("requested_at"))
    late.write.parquet(f"{root}/access_requests.parquet")
    log.limit(50).coalesce(1).write.mode("append").parquet(f"{root}/access_requests.parquet")
    return root


def test_revenue_stream_reads_folders(spark, tiny, as_folders):
    assert_same(spark_rows(streams.stream_revenue(spark, as_folders)), spark_rows(streams.stream_revenue(spark, tiny)))


def test_ledger_stream_reads_folders(spark, tiny, as_folders):
    assert_same(spark_rows(streams.stream_stock_ledger(spark, as_folders)), spark_rows(streams.stream_stock_ledger(spark, tiny)))


def test_access_stream_counts_each_request_once_in_any_order(spark, tiny, as_folders):
    got = streams.stream_access_denials(spark, as_folders, files_per_batch=1)
    requests = Tables(spark, tiny).access_requests.dropDuplicates(["request_id"]).count()
    assert got.agg(F.sum(F.col("allowed") + F.col("denied"))).first()[0] == requests
    assert_same(spark_rows(got), spark_rows(streams.stream_access_denials(spark, tiny)))


def test_customer_created_in_a_batch_keeps_its_email_through_a_chain(spark):
    # Made-up edits: each insert takes the email that the update before it would have needed.
    fields = "customer_id bigint, name string, email string, phone string, address string, gender string, age int"
    customers = spark.createDataFrame([(1, "A", "a@example.com", None, None, None, None)], fields)
    rows = []
    for i in range(6):
        rows.append((2 * i + 1, "insert", None, f"N{i}", f"n{i}@example.com", None, None, None, None))
        rows.append((2 * i + 2, "update", i + 2, f"M{i}", f"n{i}@example.com", None, None, None, None))
    edits = spark.createDataFrame(rows, f"seq bigint, op string, {fields}")
    result, rejected = M.apply_customer_edits(customers, edits)
    assert {r.customer_id: r.name for r in result.collect()} == {1: "A", **{i + 2: f"M{i}" for i in range(6)}}
    assert rejected.count() == 0


def test_approximate_quintiles_hold_for_close_amounts(spark):
    n = 5000
    metrics = spark.range(1, n + 1).select(F.col("id").alias("customer_id"), (F.col("id") % 90).alias("recency"), (F.col("id") % 7).alias("frequency"),
                                           (F.lit(5) + (F.col("id") * 7919 % 1000) / 100).cast("decimal(18,2)").alias("monetary"))
    scores = {r.customer_id: r.m_score for r in approx_quintile_scores(metrics).collect()}
    order = sorted((r.monetary, r.customer_id) for r in metrics.collect())
    for place, (_, customer) in enumerate(order):
        assert any(min(5, max(0, p) * 5 // n + 1) == scores[customer] for p in (place - n // 100, place, place + n // 100))


def test_first_load_is_taken_up_after_a_crash(spark, tiny):
    t = Tables(spark, tiny)
    business, access = {"purchases": t.purchases, "products": t.products}, {"roles": t.roles}
    target = tempfile.mkdtemp(prefix="run-")
    t.purchases.limit(100).write.parquet(f"{target}/purchases")
    seed_tables(spark, target, business, access)
    for name, df in business.items():
        assert spark.read.parquet(f"{target}/{name}").count() == df.count()
    assert not any(r.loaded for r in seed_tables(spark, target, business, access).collect())


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def small_load(spark):
    """Two small groups of made-up tables, with repeated rows and nulls."""
    business = {"products": spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id bigint, name string"),
                "customers": spark.createDataFrame([(1, "x")], "id bigint, name string"),
                "purchases": spark.createDataFrame([(i % 5, None) for i in range(20)], "id bigint, name string")}
    return business, {"roles": spark.createDataFrame([(1, "r")], "id bigint, name string"), "permissions": spark.createDataFrame([], "id bigint, name string")}


@pytest.mark.parametrize("partly", [False, True])
@pytest.mark.parametrize("stop", range(5))
def test_a_load_ends_whole_wherever_it_stopped(spark, small_load, monkeypatch, stop, partly):
    business, access = small_load
    target, complete, seen = tempfile.mkdtemp(prefix="run-"), snapshots._complete_table, []

    def stopping(df, path):
        seen.append(path)
        if len(seen) == stop + 1:
            if partly:
                df.limit(2).write.parquet(path)
            raise Stopped
        complete(df, path)

    monkeypatch.setattr(snapshots, "_complete_table", stopping)
    with pytest.raises(Stopped):
        seed_tables(spark, target, business, access)
    monkeypatch.setattr(snapshots, "_complete_table", complete)
    seed_tables(spark, target, business, access)
    assert all(r.matches for r in compare_store(spark, target, business | access).collect())


def test_a_finished_store_keeps_its_edits(spark, small_load):
    business, access = small_load
    target = tempfile.mkdtemp(prefix="run-")
    seed_tables(spark, target, business, access)
    spark.createDataFrame([(9, "new")], "id bigint, name string").write.mode("append").parquet(f"{target}/customers")
    assert not any(r.loaded for r in seed_tables(spark, target, business, access).collect())
    assert spark.read.parquet(f"{target}/customers").count() == 2


def test_a_store_without_a_journal_is_completed_if_a_table_is_missing(spark, small_load):
    business, access = small_load
    target = tempfile.mkdtemp(prefix="run-")
    business["products"].write.parquet(f"{target}/products")
    business["purchases"].limit(3).write.parquet(f"{target}/purchases")
    seed_tables(spark, target, business, access)
    assert all(r.matches for r in compare_store(spark, target, business | access).collect())


def test_rows_of_another_load_are_not_mixed_in(spark, small_load):
    business, access = small_load
    target = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(77, "other")], "id bigint, name string").write.parquet(f"{target}/purchases")
    with pytest.raises(ValueError, match="another load"):
        seed_tables(spark, target, business, access)
