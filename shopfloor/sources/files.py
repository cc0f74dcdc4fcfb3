"""CSV and JSON Lines exports and imports that round-trip every value.

All reads declare their schema; nothing is inferred.  Timestamps are written
with microseconds and an explicit offset so they read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_MARKER = "\\N"
FILE_ROWS = 500_000  # records may span lines, so one task has to read a CSV file whole


def _csv_options(null_marker: str | None) -> dict:
    opts = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
            "dateFormat": "yyyy-MM-dd"}
    if null_marker is not None:
        opts["nullValue"] = null_marker
    return opts


def export_csv(df: DataFrame, path: str, null_marker: str | None = None, compression: str = "none") -> None:
    """Headed CSV, no index column, in files of at most ``FILE_ROWS`` rows.  Values
    holding commas, quotes or line breaks are quoted (quotes doubled); outer spaces are kept.
    Reports leave NULL empty; snapshots pass ``null_marker`` so NULL and '' stay distinct."""
    (df.write.mode("errorifexists").options(**_csv_options(null_marker))
     .option("compression", compression).option("maxRecordsPerFile", FILE_ROWS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType,
             null_marker: str | None = None) -> DataFrame:
    """Read a headed CSV export under a declared schema; records may span lines."""
    return (spark.read.schema(schema).options(**_csv_options(null_marker))
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def export_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """JSON Lines: one object per row, every column present, NULL as null."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("compression", compression).option("maxRecordsPerFile", FILE_ROWS)
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))


def import_csv(spark: SparkSession, path: str, target: DataFrame) -> DataFrame:
    """Append a headed CSV export to ``target``, keeping the file's ids and
    reading it under the target's schema."""
    incoming = read_csv(spark, path, target.schema)
    return target.unionByName(incoming)
