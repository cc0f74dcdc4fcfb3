"""Table versions written together or not at all.

Plain Parquet folders have no transactions, so a change that touches
several tables writes every table into a fresh version folder and writes the
manifest last.  A version without a manifest is incomplete and is ignored by
``read_version``; inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], kind: str) -> str:
    """Write ``tables`` under ``root`` and then the manifest; returns ``root``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    manifest = {"kind": kind, "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                "tables": {name: {"path": f"{root}/{name}", "schema": df.schema.jsonValue()}
                           for name, df in tables.items()}}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(f"{root}/{MANIFEST}")
    return root


def read_manifest(spark: SparkSession, root: str) -> dict:
    """The manifest of a complete version; raises if it is missing."""
    rows = spark.read.text(f"{root}/{MANIFEST}").collect()
    if not rows:
        raise FileNotFoundError(f"no manifest under {root}")
    return json.loads(rows[0].value)


def read_version(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from pyspark.sql.types import StructType
    manifest = read_manifest(spark, root)
    return {name: spark.read.schema(StructType.fromJson(meta["schema"])).parquet(meta["path"])
            for name, meta in manifest["tables"].items()}
