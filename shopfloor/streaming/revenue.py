"""Streaming revenue per sale date and category, and access-check counts per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.time import utc_date
from shopfloor.operators.access import granted_names


def revenue_stream(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and units per (sale date, current category), kept up to date.

    No watermark: a sale back-dated by any amount still updates its date.
    State holds one row per (date, category), so it grows with the calendar,
    not with sales.  Orphan sales are dropped by the stream-static joins.
    """
    known = (sales.join(products.select("product_id", "category"), "product_id", "inner")
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return known.groupBy("sale_date", "category").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"), F.sum("quantity").alias("units"))


def access_stream(requests: DataFrame, users: DataFrame, roles: DataFrame, grants: DataFrame,
                  permissions: DataFrame) -> DataFrame:
    """Allowed and denied request counts per UTC day.

    Each request_id counts once, however late a copy or the request itself
    arrives.  The ids seen are kept as state, which grows with the log; the
    recommended session settings keep it in RocksDB, on disk.
    """
    pairs = granted_names(roles, grants, permissions).select("role_id", "permission",
                                                             F.lit(True).alias("_granted"))
    once = requests.dropDuplicates(["request_id"])
    checked = (once.join(users.select("user_id", "role_id"), "user_id", "left")
               .join(F.broadcast(pairs), ["role_id", "permission"], "left")
               .withColumn("allowed", F.coalesce("_granted", F.lit(False))))
    return checked.groupBy(utc_date(F.col("requested_at")).alias("day")).agg(
        F.count_if(F.col("allowed")).alias("allowed"), F.count_if(~F.col("allowed")).alias("denied"))


def start_updates(aggregate: DataFrame, sink, checkpoint: str, available_now: bool = True):
    """Run an aggregate in update mode into a ``foreachBatch`` sink."""
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
