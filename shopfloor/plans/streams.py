"""Streaming jobs run to completion over a stored table: each starts its
query with an available-now trigger, waits, and returns the final result
read back from the sink.  Checkpoints make a restart resume exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import new_work_dir
from shopfloor.sources.tables import Tables
from shopfloor.streaming import ledger as L
from shopfloor.streaming import revenue as RV
from shopfloor.streaming.sources import latest_rows, table_stream, write_batches


def _run_ledger(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = 64,
               pattern: str | None = None) -> DataFrame:
    """Run the stock ledger stream over ``sale_requests`` and return the totals of all products."""
    t = Tables(spark, root)
    work = work or new_work_dir(spark, "stock_ledger")
    stream = table_stream(spark, root, "sale_requests", files_per_batch, pattern)
    L.start_ledger(L.valid_request_stream(stream, t.products, t.customers), f"{work}/ledger", f"{work}/checkpoint").awaitTermination()
    return L.ledger_totals(spark, f"{work}/ledger")


def stream_stock_ledger(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = 64) -> DataFrame:
    """Per product: accepted and rejected requests, accepted units and the balance."""
    return _run_ledger(spark, root, work, files_per_batch).select(
        "product_id", "accepted_requests", "accepted_units", "rejected_requests", "stock")


def stream_low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose balance first fell to ten units or fewer through an accepted request."""
    return (_run_ledger(spark, root).where(F.col("alert_seq").isNotNull())
            .select("product_id", "alert_seq", "stock_after"))


def stream_revenue(spark: SparkSession, root: str, work: str | None = None,
                   files_per_batch: int | None = 64, pattern: str | None = None) -> DataFrame:
    """Revenue and units per sale date and category from the streamed sales."""
    t = Tables(spark, root)
    work = work or new_work_dir(spark, "stream_revenue")
    agg = RV.revenue_stream(table_stream(spark, root, "purchases", files_per_batch, pattern),
                            t.products, t.customers)
    RV.start_updates(agg, write_batches(f"{work}/sink"), f"{work}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{work}/sink", ["sale_date", "category"]).select(
        "sale_date", "category", "revenue", "units")


def stream_access_denials(spark: SparkSession, root: str, work: str | None = None,
                          files_per_batch: int | None = 64, pattern: str | None = None) -> DataFrame:
    """Allowed and denied permission checks per day from the streamed log."""
    t = Tables(spark, root)
    work = work or new_work_dir(spark, "stream_access")
    agg = RV.access_stream(table_stream(spark, root, "access_requests", files_per_batch, pattern),
                           t.users, t.roles, t.role_permissions, t.permissions)
    RV.start_updates(agg, write_batches(f"{work}/sink"), f"{work}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{work}/sink", ["day"]).select("day", "allowed", "denied")


STREAM_REVENUE_SQL = """
SELECT s.sale_date, p.category, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(s.quantity) AS BIGINT) AS units
FROM purchases s JOIN products p USING (product_id) WHERE s.customer_id IN (SELECT customer_id FROM customers)
GROUP BY 1, 2
"""

STREAM_ACCESS_DENIALS_SQL = """
WITH pairs AS (SELECT g.role_id, p.name AS permission
               FROM role_permissions g JOIN roles r USING (role_id) JOIN permissions p USING (permission_id)),
req AS (SELECT DISTINCT ON (request_id) * FROM access_requests ORDER BY request_id),
chk AS (SELECT q.requested_at, EXISTS (SELECT 1 FROM users u JOIN pairs USING (role_id)
                                      WHERE u.user_id = q.user_id AND pairs.permission = q.permission) AS ok
        FROM req q)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) FILTER (WHERE ok) AS allowed,
       count(*) FILTER (WHERE NOT ok) AS denied FROM chk GROUP BY 1
"""

_WALK = """
req AS (SELECT DISTINCT ON (seq) * FROM sale_requests ORDER BY seq),
v AS (SELECT r.seq, r.product_id, r.quantity, row_number() OVER (PARTITION BY r.product_id ORDER BY r.seq) AS i
      FROM req r WHERE r.product_id IS NOT NULL AND r.customer_id IS NOT NULL AND r.quantity IS NOT NULL
        AND r.sale_date IS NOT NULL AND r.quantity >= 1
        AND r.product_id IN (SELECT product_id FROM products)
        AND r.customer_id IN (SELECT customer_id FROM customers)),
walk AS (
  SELECT v.product_id, v.i, v.seq, v.quantity, p.stock >= v.quantity AS accepted,
         CASE WHEN p.stock >= v.quantity THEN p.stock - v.quantity ELSE p.stock END AS left_after
  FROM v JOIN products p USING (product_id) WHERE v.i = 1
  UNION ALL
  SELECT v.product_id, v.i, v.seq, v.quantity, w.left_after >= v.quantity,
         CASE WHEN w.left_after >= v.quantity THEN w.left_after - v.quantity ELSE w.left_after END
  FROM walk w JOIN v ON v.product_id = w.product_id AND v.i = w.i + 1)
"""

STREAM_STOCK_LEDGER_SQL = f"""WITH RECURSIVE {_WALK.strip()}
SELECT product_id, count(*) FILTER (WHERE accepted) AS accepted_requests,
       CAST(coalesce(sum(quantity) FILTER (WHERE accepted), 0) AS BIGINT) AS accepted_units,
       count(*) FILTER (WHERE NOT accepted) AS rejected_requests, CAST(arg_max(left_after, i) AS BIGINT) AS stock
FROM walk GROUP BY product_id"""

STREAM_LOW_STOCK_ALERTS_SQL = f"""WITH RECURSIVE {_WALK.strip()}
SELECT product_id, arg_min(seq, seq) AS alert_seq, CAST(arg_min(left_after, seq) AS BIGINT) AS stock_after
FROM walk WHERE accepted AND left_after <= 10 GROUP BY product_id"""
