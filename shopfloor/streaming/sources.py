"""Streaming reads of stored tables and result sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schemas import schema_of


DEFAULT_FILES_PER_BATCH = 64


def table_stream(spark: SparkSession, folder: str, table: str,
                 files_per_batch: int | None = DEFAULT_FILES_PER_BATCH, pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``, at most ``files_per_batch`` files per
    micro-batch so stateful groups stay bounded.

    ``<table>.parquet`` may be one file or a folder of part files; ``pattern`` names files in
    ``folder`` itself instead.
    """
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A glob, since a streamed path without one has to be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def write_batches(path: str):
    """``foreachBatch`` sink writing each micro-batch's updated rows with its
    batch id into a new folder; a batch replayed after a restart writes an
    identical copy, which ``latest_rows`` collapses."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.parquet(
            f"{path}/batch={batch_id}-{uuid.uuid4().hex[:8]}")

    return sink


def latest_rows(spark: SparkSession, path: str, key: list[str], order: str = "_batch") -> DataFrame:
    """Latest emitted row per key across all written micro-batches."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in key and c != order and c != "batch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
