"""Streaming stock ledger: admit or reject each arriving request against a
balance carried across micro-batches and restarts.

Every micro-batch becomes one version of the ledger: the requests it brought
and the totals of all products so far, with a manifest last.  A batch that is
delivered again after a stop finds its version and does nothing.  Requests
count in seq order, whatever the order of the files: where a batch brings a
request older than one already counted, that product's requests are admitted
again from its first balance; all others go on from the balance they have.
Admission is the batch operator, so a hot product is split among tasks.  No
watermark: back-dated requests are kept.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.admission import admit
from shopfloor.session import cut_lineage
from shopfloor.sources.versions import MANIFEST, write_version

ALERT_LEVEL = 10
REQUESTS = "product_id bigint, seq bigint, quantity bigint, stock bigint"
TOTALS = ("product_id bigint, opening bigint, last_seq bigint, accepted_requests bigint, accepted_units bigint, "
          "rejected_requests bigint, stock bigint, alert struct<seq:bigint,stock_after:bigint>")


def valid_request_stream(requests: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Streamed requests that pass the sale rules, with the product's stock attached."""
    complete = (F.col("product_id").isNotNull() & F.col("customer_id").isNotNull() &
                F.col("quantity").isNotNull() & F.col("sale_date").isNotNull() & (F.col("quantity") >= 1))
    return (requests.where(complete)
            .join(products.select("product_id", "stock"), "product_id", "inner")
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("product_id", "seq", "quantity", "stock"))


def _versions(spark: SparkSession, ledger: str) -> dict[int, dict[str, str]]:
    """Table folders of each complete version, by the number of its micro-batch."""
    try:
        found = [json.loads(r.value) for r in spark.read.text(f"{ledger}/*/{MANIFEST}").collect()]
    except AnalysisException:
        return {}
    return {int(m["kind"].removeprefix("batch ")): {name: t["path"] for name, t in m["tables"].items()} for m in found}


def _read_totals(spark: SparkSession, versions: dict[int, dict[str, str]]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(versions[max(versions)]["totals"])


def advance(totals: DataFrame, earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Totals after ``new`` requests; ``earlier`` holds all that ``totals`` count, and no seq is in both."""
    touched = new.groupBy("product_id").agg(F.min("seq").alias("first_seq"), F.min("stock").alias("first_stock")).join(totals, "product_id", "left")
    again = F.coalesce(F.col("first_seq") < F.col("last_seq"), F.lit(True))  # never seen, or counted too far
    touched = cut_lineage(touched.select("product_id", again.alias("again"), F.coalesce("opening", "first_stock").alias("opening"), F.when(
        again, F.coalesce("opening", "first_stock")).otherwise(F.col("stock")).alias("stock")), "ledger_touched")
    rows = new.unionByName(earlier.join(touched.where("again").select("product_id"), "product_id", "left_semi"))
    after = F.col("available") - F.col("quantity")
    counted = admit(rows, touched).groupBy("product_id").agg(
        F.max("seq").alias("new_last"), F.count_if("accepted").alias("new_accepted"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("quantity"))), F.lit(0)).alias("new_units"), F.count_if(~F.col("accepted")).alias("new_rejected"),
        F.min(F.when(F.col("accepted") & (after <= ALERT_LEVEL), F.struct("seq", after.alias("stock_after")))).alias("new_alert"))
    going_on = touched.where("not again").select("product_id", F.lit(True).alias("on"))
    before = totals.join(going_on, "product_id", "left")

    def added(old: str, more: str):
        return (F.when(F.col("on"), F.col(old)).otherwise(0) + F.col(more)).alias(old)

    changed = counted.join(touched.select("product_id", F.col("opening").alias("first_balance"), F.col("stock").alias("balance")), "product_id").join(before, "product_id", "left").select(
        "product_id", F.col("first_balance").alias("opening"), F.col("new_last").alias("last_seq"), added("accepted_requests", "new_accepted"), added("accepted_units", "new_units"),
        added("rejected_requests", "new_rejected"), (F.col("balance") - F.col("new_units")).alias("stock"),
        F.coalesce(F.when(F.col("on"), F.col("alert")), F.col("new_alert")).alias("alert"))
    return totals.join(touched, "product_id", "left_anti").unionByName(changed)


def ledger_sink(ledger: str):
    """``foreachBatch`` sink that writes the ledger's next version under ``ledger``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = _versions(spark, ledger)
        if batch_id in versions:
            return
        earlier = spark.createDataFrame([], REQUESTS)
        if versions:
            earlier = spark.read.schema(REQUESTS).parquet(*(v["requests"] for v in versions.values()))
        new = cut_lineage(batch.dropDuplicates(["seq"]), "ledger_new")
        span = new.agg(F.min("seq"), F.max("seq")).first()
        if span[0] is None:
            return
        known = earlier.where(F.col("seq").between(*span)).select("seq")
        new = cut_lineage(new.join(known, "seq", "left_anti").select("product_id", "seq", "quantity", "stock"), "ledger_new")
        write_version(spark, f"{ledger}/{uuid.uuid4().hex}", {"requests": new, "totals": advance(_read_totals(spark, versions), earlier, new)}, f"batch {batch_id}")

    return sink


def start_ledger(valid_requests: DataFrame, ledger: str, checkpoint: str, available_now: bool = True):
    """Start the stream into the ledger folder; with the same two folders it goes on where it stopped."""
    writer = valid_requests.writeStream.foreachBatch(ledger_sink(ledger)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ledger_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Per product with a valid request: counts, units, the balance, and the request that first brought it to ten units or fewer."""
    return _read_totals(spark, _versions(spark, ledger)).select(
        "product_id", "accepted_requests", "accepted_units", "rejected_requests", "stock", F.col("alert.seq").alias("alert_seq"), "alert.stock_after")
