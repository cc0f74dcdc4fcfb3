"""Seeding, exports, named snapshots and restores of the stored tables.

Every folder written here is new; nothing is overwritten.  Multi-table
writes put a manifest last, so a folder without one is incomplete.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor.session import cut_lineage
from shopfloor.sources.files import NULL_MARKER, export_csv, export_json, read_csv, read_json

MANIFEST = "_manifest"
JOURNAL = "_load_journal"
EXPORT_VERSION = "1.0"


def _write_json_file(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, default=str),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(path)


def read_json_file(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    if not rows:
        raise FileNotFoundError(path)
    return json.loads(rows[0].value)


def _count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def _table_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _note_load(spark: SparkSession, target: str, event: str, name: str) -> None:
    line = json.dumps({"event": event, "name": name, "at": dt.datetime.now(dt.timezone.utc).isoformat()})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{target}/{JOURNAL}")


def _noted_loads(spark: SparkSession, target: str) -> set[tuple[str, str]]:
    """(event, name) of every entry in the target's load journal."""
    try:
        return {(e["event"], e["name"]) for e in (json.loads(r.value) for r in spark.read.text(f"{target}/{JOURNAL}").collect())}
    except AnalysisException:
        return set()


def _complete_table(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` that the table at ``path`` lacks, repeated rows by their number."""
    there = _table_or_none(df.sparkSession, path, df.schema)
    if there is None:
        df.write.mode("append").parquet(path)
        return
    missing = cut_lineage(surplus_rows(df, there), "missing")
    if not missing.where("surplus < 0").isEmpty():
        raise ValueError(f"{path} holds rows of another load; load into a new folder")
    missing.select("row", F.explode(F.sequence(F.lit(1), "surplus"))).select("row.*").write.mode("append").parquet(path)


def seed_tables(spark: SparkSession, target: str, business: dict[str, DataFrame],
                access: dict[str, DataFrame], business_guard: str = "products",
                access_guard: str = "roles", names: dict[str, str] | None = None) -> DataFrame:
    """Idempotent first load into ``target``, taken up again wherever it stopped.

    A journal in the target notes when the load of a group begins, when each of its tables is whole, and when the group
    is.  A group is loaded if it has begun but not ended, or if its guard table (``business_guard``, ``access_guard``) is
    absent or empty; otherwise it is left as it is, edited rows included.  In a store without a journal, a group with a
    table missing counts as unfinished.  Tables noted as whole are not touched again, the others get the rows they lack;
    nothing is deleted, so a table to be completed that holds rows which its source lacks is an error.

    ``names`` maps a source name to its stored name (the sales table is stored as ``sales``).  Returns one row per source
    table: ``table_name, loaded, rows_written`` (the table's rows if its group was loaded, else 0).
    """
    names = names or {}
    noted = _noted_loads(spark, target)
    rows = []
    for group, guard in ((business, business_guard), (access, access_guard)):
        stored = {name: f"{target}/{names.get(name, name)}" for name in group}
        there = {names.get(name, name): _table_or_none(spark, stored[name], df.schema) for name, df in group.items()}
        begun, ended = ("begun", guard) in noted, ("ended", guard) in noted
        unfinished = not ended and (begun or None in there.values())
        if not unfinished and there[guard] is not None and not there[guard].isEmpty():
            rows += [(name, False, 0) for name in group]
            continue
        if not begun:
            _note_load(spark, target, "begun", guard)
        for name, df in group.items():
            if ended or ("whole", name) not in noted:
                _complete_table(df, stored[name])
                _note_load(spark, target, "whole", name)
            rows.append((name, True, _count_rows(spark.read.schema(df.schema).parquet(stored[name]))))
        _note_load(spark, target, "ended", guard)
    return spark.createDataFrame(rows, "table_name string, loaded boolean, rows_written bigint")


def compare_store(spark: SparkSession, target: str, sources: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """``table_name, row_count, matches`` for each source table: rows in the store, and whether they equal the source's."""
    rows = []
    for name, df in sources.items():
        stored = spark.read.parquet(f"{target}/{(names or {}).get(name, name)}")
        rows.append((name, _count_rows(stored), same_rows(stored, df)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str,
                  kind: str = "csv_export") -> DataFrame:
    """Headed CSV per table plus a manifest (date, type, tables, version) written last.

    Returns the row count of every exported table read back from its files."""
    for name, df in tables.items():
        export_csv(df, f"{out}/{name}")
    _write_json_file(spark, f"{out}/{MANIFEST}", {
        "export_date": dt.datetime.now(dt.timezone.utc).isoformat(), "export_type": kind,
        "tables": list(tables), "version": EXPORT_VERSION})
    parts = [read_csv(spark, f"{out}/{name}", df.schema).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def default_snapshot_name() -> str:
    return "snapshot-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    name: str | None = None) -> tuple[str, DataFrame]:
    """Named snapshot under ``root/name``: per table CSV (with a NULL marker)
    and JSON Lines data, both gzipped, plus its schema; the manifest (name, time, tables with
    row counts and schemas) is written only after all data.  Any failing table
    fails the whole snapshot, which then has no manifest."""
    name = name or default_snapshot_name()
    base = f"{root.rstrip('/')}/{name}"
    entries = {}
    for table, df in tables.items():
        export_csv(df, f"{base}/{table}/csv", null_marker=NULL_MARKER, compression="gzip")
        export_json(df, f"{base}/{table}/json", compression="gzip")
        _write_json_file(spark, f"{base}/{table}/schema", df.schema.jsonValue())
        entries[table] = {"rows": _count_rows(read_csv(spark, f"{base}/{table}/csv", df.schema, NULL_MARKER)),
                          "schema": df.schema.jsonValue()}
    _write_json_file(spark, f"{base}/{MANIFEST}", {
        "name": name, "created_at": dt.datetime.now(dt.timezone.utc).isoformat(), "tables": entries})
    counts = spark.createDataFrame([(t, e["rows"]) for t, e in entries.items()],
                                   "table_name string, row_count bigint")
    return base, counts


def read_snapshot(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Tables of a complete snapshot under their recorded schemas (requires the manifest)."""
    manifest = read_json_file(spark, f"{base}/{MANIFEST}")
    return {t: read_csv(spark, f"{base}/{t}/csv", StructType.fromJson(e["schema"]), NULL_MARKER)
            for t, e in manifest["tables"].items()}


def surplus_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that ``a`` and ``b`` do not hold equally often, as ``row``, with how many more of them ``a`` has as ``surplus``.

    Columns are matched by position; both tables are shuffled once."""
    names = [f"c{i}" for i in range(len(a.columns))]
    both = a.toDF(*names).withColumn("side", F.lit(1)).union(b.toDF(*names).withColumn("side", F.lit(-1)))
    counted = both.groupBy(*names).agg(F.sum("side").alias("surplus")).where("surplus <> 0")
    return counted.select(F.struct(*(F.col(n).alias(c) for n, c in zip(names, a.columns))).alias("row"), "surplus")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality with equal types."""
    if [f.dataType for f in a.schema.fields] != [f.dataType for f in b.schema.fields]:
        return False
    return surplus_rows(a, b).isEmpty()


def restore_snapshot(spark: SparkSession, snapshot: str, live: dict[str, DataFrame], backup_root: str,
                     store: str, expected: dict[str, DataFrame] | None = None) -> DataFrame:
    """Restore every table listed in a snapshot manifest into a new store version.

    The manifest is required; the current ``live`` tables are snapshotted
    into ``backup_root`` first; every listed table is then reloaded with its
    recorded schema and written under ``store`` with the manifest last, so a
    failure leaves no complete version and the live state stands.  Returns
    ``table_name, row_count, matches`` where ``matches`` compares the restored
    rows with ``expected`` (default: the snapshot's own data).
    """
    source = read_snapshot(spark, snapshot)
    snapshot_tables(spark, live, backup_root, "before-restore-" + default_snapshot_name())
    for table, df in source.items():
        df.write.mode("errorifexists").parquet(f"{store}/{table}")
    _write_json_file(spark, f"{store}/{MANIFEST}", {
        "restored_from": snapshot, "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "tables": {t: df.schema.jsonValue() for t, df in source.items()}})
    expected = expected or source
    rows = []
    for table, df in source.items():
        restored = spark.read.schema(df.schema).parquet(f"{store}/{table}")
        rows.append((table, _count_rows(restored), same_rows(restored, expected[table])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def restore_preview(snapshot: dict[str, DataFrame], live: dict[str, DataFrame], ignore: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """What restoring ``snapshot`` over ``live`` would do to each record; equal records are left out.

    Records are matched by their table's first column in the snapshot.  ``action``: ``remove`` (only live), ``return`` (only in
    the snapshot) or ``revert`` (different values, whose columns ``changed_columns`` names in order).  Columns in ``ignore`` or
    missing on either side are not compared.
    """
    parts = []
    for table, saved in snapshot.items():
        key, now = saved.columns[0], live[table]
        compared = sorted(c for c in saved.columns if c in now.columns and c != key and c not in ignore)
        old = saved.select(F.col(key).alias("id"), F.struct(F.lit(1), *compared).alias("old"))
        new = now.select(F.col(key).alias("id"), F.struct(F.lit(1), *compared).alias("new"))
        both = F.col("old").isNotNull() & F.col("new").isNotNull()
        differing = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in compared)))
        rows = old.join(new, "id", "full").select(
            F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"),
            F.when(F.col("old").isNull(), "remove").when(F.col("new").isNull(), "return").otherwise("revert").alias("action"),
            F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
        parts.append(rows.where((F.col("action") != "revert") | (F.size("changed_columns") > 0)))
    return functools.reduce(DataFrame.unionByName, parts)
