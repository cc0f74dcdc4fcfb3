"""Round trips of exports and snapshots, seeding idempotence and failed restores."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shopfloor.plans import io as IO
from shopfloor.schemas import schema_of
from shopfloor.sources import files
from shopfloor.sources import snapshots as SN
from shopfloor.sources.files import NULL_MARKER, export_csv, read_csv
from shopfloor.sources.tables import Tables


def _awkward(spark):
    # Made-up customer rows with quotes, commas, newlines, outer spaces and nulls.
    ts = dt.datetime(2024, 5, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    rows = [(1, ' Ann "Jr" ', "a@x.test", "007", 'Flat 2, "North"\nLeeds', "Female", 30, ts),
            (2, "Bo", "b@x.test", "", None, None, None, ts),
            (3, "Café", "c@x.test", None, "  padded  ", "Other", 95, None)]
    return spark.createDataFrame(rows, schema_of("customers"))


def _files(path):
    out = []
    for d, _, names in os.walk(path):
        out += [os.path.join(d, n) for n in names]
    return sorted(out)


def test_csv_round_trip_keeps_every_value_with_null_marker(spark):
    df = _awkward(spark)
    out = tempfile.mkdtemp(prefix="run-") + "/c"
    export_csv(df, out, null_marker=NULL_MARKER)
    back = read_csv(spark, out, df.schema, NULL_MARKER)
    assert SN.same_rows(back, df)


def test_report_csv_keeps_quotes_and_newlines(spark):
    df = _awkward(spark).where("customer_id <> 2")
    out = tempfile.mkdtemp(prefix="run-") + "/c"
    export_csv(df, out)
    assert SN.same_rows(read_csv(spark, out, df.schema), df)


def test_seed_is_idempotent(spark, tiny):
    target = tempfile.mkdtemp(prefix="run-") + "/store"
    first = {r.table_name: (r.loaded, r.rows_written) for r in IO.seed_initial_load(spark, tiny, target).collect()}
    t = Tables(spark, tiny)
    assert first["purchases"] == (True, t.purchases.count())
    assert first["role_permissions"] == (True, t.role_permissions.count())
    before = [(f, os.path.getmtime(f)) for f in _files(target)]
    second = IO.seed_initial_load(spark, tiny, target).collect()
    assert all(not r.loaded and r.rows_written == 0 for r in second) and len(second) == 6
    assert [(f, os.path.getmtime(f)) for f in _files(target)] == before
    stored = spark.read.schema(schema_of("purchases")).parquet(f"{target}/sales")
    assert SN.same_rows(stored, t.purchases)


def test_snapshot_round_trip_and_restore(spark, tiny):
    t = Tables(spark, tiny)
    tables = {"products": t.products, "customers": t.customers, "purchases": t.purchases}
    root = tempfile.mkdtemp(prefix="run-")
    base, counts = SN.snapshot_tables(spark, tables, root, "s1")
    assert {r.table_name: r.row_count for r in counts.collect()} == {k: v.count() for k, v in tables.items()}
    restored = SN.read_snapshot(spark, base)
    for name, df in tables.items():
        assert SN.same_rows(restored[name], df)
    result = SN.restore_snapshot(spark, base, tables, f"{root}/backups", f"{root}/store/v1", expected=tables)
    assert all(r.matches for r in result.collect())


def test_restore_without_manifest_changes_nothing(spark, tiny):
    t = Tables(spark, tiny)
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/broken/products")
    with pytest.raises(Exception):
        SN.restore_snapshot(spark, f"{root}/broken", {"products": t.products}, f"{root}/backups",
                            f"{root}/store/v1")
    assert not os.path.exists(f"{root}/store/v1/_manifest")


def test_json_lines_keep_explicit_nulls(spark):
    df = _awkward(spark)
    out = tempfile.mkdtemp(prefix="run-") + "/j"
    from shopfloor.sources.files import export_json, read_json
    export_json(df, out)
    text = "".join(open(f).read() for f in _files(out) if f.endswith(".json"))
    assert '"address":null' in text
    assert SN.same_rows(read_json(spark, out, df.schema), df)
    assert Decimal("1") == Decimal("1.00")


def test_long_tables_are_exported_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(files, "FILE_ROWS", 10)
    df = spark.range(35).coalesce(1)
    out = tempfile.mkdtemp(prefix="run-") + "/c"
    export_csv(df, out)
    assert len([f for f in _files(out) if f.endswith(".csv")]) == 4
    assert SN.same_rows(read_csv(spark, out, df.schema), df)


def test_snapshot_data_is_compressed(spark):
    df = _awkward(spark)
    base, _ = SN.snapshot_tables(spark, {"customers": df}, tempfile.mkdtemp(prefix="run-"), "s1")
    data = [f for f in _files(base) if "/part-" in f and ("/csv/" in f or "/json/" in f)]
    assert data and all(f.endswith((".csv.gz", ".json.gz")) for f in data)
    assert SN.same_rows(SN.read_snapshot(spark, base)["customers"], df)
    assert SN.same_rows(files.read_json(spark, f"{base}/customers/json", df.schema), df)


def test_rows_are_compared_by_number_and_shuffled_once(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id int, name string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "y")], "id int, label string")
    found = SN.surplus_rows(a, b)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.row.id, r.row.name, r.surplus) for r in found.collect()} == {(1, None, 1), (2, "x", -1), (3, "y", -1)}
    assert not SN.same_rows(a, b) and SN.same_rows(a, a.orderBy("id"))
