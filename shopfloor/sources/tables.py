"""Scans of the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schemas import TABLE_DDL, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one stored table; filters and projections applied later
    are pushed into the Parquet reader by Catalyst."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).purchases`` scans on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_DDL}
