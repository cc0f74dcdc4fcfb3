"""Export, snapshot and first-load jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schemas import ALL_TABLES, schema_of
from shopfloor.session import new_work_dir
from shopfloor.sources import snapshots as SN
from shopfloor.sources.files import export_json, read_json
from shopfloor.sources.tables import Tables


BUSINESS = ("products", "customers", "purchases")
ACCESS = ("roles", "permissions", "role_permissions")


def first_load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that a first load writes."""
    t = Tables(spark, root)
    return {name: getattr(t, name) for name in BUSINESS + ACCESS}


def seed_initial_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """First load of the business tables and access lookups into an empty
    target store (a fresh folder by default); a second run writes nothing, unless the first one broke off."""
    tables = first_load_tables(spark, root)
    target = target or new_work_dir(spark, "seed_initial_load")
    return SN.seed_tables(spark, target, {n: tables[n] for n in BUSINESS}, {n: tables[n] for n in ACCESS}, names={"purchases": "sales"})


def export_business_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products, customers and sales as headed CSV plus a manifest; row counts read back."""
    t = Tables(spark, root)
    out = out or new_work_dir(spark, "export_business_tables")
    return SN.export_tables(spark, {"products": t.products, "customers": t.customers,
                                    "sales": t.purchases}, out)


def export_json_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customers as JSON Lines with explicit nulls, read back under the customers schema."""
    out = out or new_work_dir(spark, "export_json_lines")
    export_json(Tables(spark, root).customers, f"{out}/customers")
    return read_json(spark, f"{out}/customers", schema_of("customers"))


def snapshot_tables(spark: SparkSession, root: str, snapshot_root: str | None = None,
                    name: str | None = None) -> DataFrame:
    """Named snapshot of all twelve tables (CSV, JSON Lines, schemas, manifest last)."""
    t = Tables(spark, root)
    snapshot_root = snapshot_root or new_work_dir(spark, "snapshots")
    _, counts = SN.snapshot_tables(spark, {n: getattr(t, n) for n in ALL_TABLES}, snapshot_root, name)
    return counts


EXPORT_BUSINESS_TABLES_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sales', count(*) FROM purchases
"""
EXPORT_JSON_LINES_SQL = "SELECT * FROM customers"
SNAPSHOT_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in ALL_TABLES)
SEED_INITIAL_LOAD_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, true AS loaded, count(*) AS rows_written FROM {n}"
    for n in ("products", "customers", "purchases", "roles", "permissions", "role_permissions"))
