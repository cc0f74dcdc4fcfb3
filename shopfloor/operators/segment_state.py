"""Customer segments kept up to date from changes to sales, without reading all sales again.

The stored state has one row for each buyer and day with purchases: their number and revenue.  A batch of new, back-dated or
reversed sales is reduced to the same form, with reversals negative, and written beside the state as a folder of its own.  The
sum of all folders is the current state, so when a buyer's latest sale is reversed, the day before it counts again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.rfm import rfm_metrics, segment_buyers
from shopfloor.session import cut_lineage

MONEY = "decimal(28,2)"
KIND = f"customer_id bigint, sale_date date, sales bigint, revenue {MONEY}"


def _buyer_days(days: DataFrame) -> DataFrame:
    return days.groupBy("customer_id", "sale_date").agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY).alias("revenue")).where(
        "sales <> 0 or revenue <> 0")


def sale_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Added and removed sales as changes of each buyer's days; a sale that is both changes nothing."""
    parts = [rows.select("customer_id", "sale_date", F.lit(sign).cast("bigint").alias("sales"), (F.col("total_amount") * sign).cast(MONEY).alias("revenue"))
             for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
    return _buyer_days(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


class SegmentState:
    """The state in folder ``root``: a folder of changes for each applied batch, and the log that names them.

    A batch counts once it is in the log, which is written last.  Each attempt has a folder of its own, so nothing is read of one
    that broke off, and the batch can be applied again.  One writer at a time may apply batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def applied(self) -> dict[str, str]:
        """Names of the batches applied so far, with the folders of their changes."""
        try:
            rows = self.spark.read.schema("batch string, folder string").json(f"{self.root}/applied").collect()
        except AnalysisException:
            return {}
        return {r.batch: r.folder for r in rows}

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Apply one batch of :func:`sale_changes`; False, and nothing done, if a batch of that name was applied before."""
        if batch in self.applied():
            return False
        folder = uuid.uuid4().hex
        changes.write.parquet(f"{self.root}/changes/{folder}")
        self.spark.createDataFrame([(batch, folder)], "batch string, folder string").coalesce(1).write.mode("append").json(f"{self.root}/applied")
        return True

    def buyers(self) -> DataFrame:
        """Last purchase, number of sales and revenue of every buyer, from the changes applied so far."""
        folders = [f"{self.root}/changes/{folder}" for folder in self.applied().values()]
        days = self.spark.read.schema(KIND).parquet(*folders) if folders else self.spark.createDataFrame([], KIND)
        return _buyer_days(days).where("sales > 0").groupBy("customer_id").agg(
            F.max("sale_date").alias("last_purchase"), F.sum("sales").alias("frequency"), F.sum("revenue").cast(MONEY).alias("monetary"))

    def segments(self) -> DataFrame:
        """Metrics, scores and segment of every buyer, as a full run over the remaining sales gives them."""
        return segment_buyers(rfm_metrics(cut_lineage(self.buyers(), "buyers")))
