"""Batch maintenance jobs: validation, pricing, admission, posting, reversal and edit batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import admission as A
from shopfloor.operators import inventory as I
from shopfloor.operators import maintenance as M
from shopfloor.operators import validation as V
from shopfloor.operators.sales import known_sales
from shopfloor.session import cut_lineage, new_work_dir
from shopfloor.sources.tables import Tables
from shopfloor.sources.versions import read_version, write_version


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue inserts and updates checked against the entry rules."""
    return V.validate_products(Tables(spark, root).product_changes)


def validate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer inserts and updates checked against the entry rules."""
    return V.validate_customers(Tables(spark, root).customer_edits)


def _checked(t: Tables) -> DataFrame:
    return V.validate_sales(t.sale_requests, t.products, t.customers)


def validate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale requests (one per seq) with missing fields and unknown keys flagged."""
    return _checked(Tables(spark, root)).select("seq", "valid", "reasons")


def rejected_request_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Invalid sale requests counted per failed rule (a request can fail several)."""
    checked = _checked(Tables(spark, root))
    return (checked.where(~F.col("valid")).select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("requests")))


def price_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid sale requests priced at the product's current price."""
    t = Tables(spark, root)
    return V.price_sales(_checked(t), t.products)


def admit_sales(spark: SparkSession, root: str, span: int = A.DEFAULT_SPAN) -> DataFrame:
    """Valid requests admitted in arrival order while stock lasts."""
    t = Tables(spark, root)
    valid = _checked(t).where("valid")
    return A.admit(valid, t.products, span).select("seq", "accepted", "available")


def post_sale_requests(spark: SparkSession, root: str, span: int = A.DEFAULT_SPAN) -> DataFrame:
    """Validate, price and admit requests; append accepted sales and reduce
    stock in one new table version (sales additions and products), with the
    invalid requests quarantined beside them.  Returns one status row per seq."""
    return _post(spark, Tables(spark, root), span)[0]


def _post(spark: SparkSession, t: Tables, span: int) -> tuple[DataFrame, str]:
    """One status row per request, and the folder of the version that was written."""
    checked = cut_lineage(_checked(t), "checked_requests")
    priced = V.price_sales(checked, t.products)
    admitted = cut_lineage(A.admit(priced, t.products, span).join(
        priced.select("seq", "unit_price", "total_amount"), "seq", "inner"), "admitted_requests")
    status = (checked.select("seq", "valid", "reasons")
              .join(admitted.select("seq", "accepted", "available", "unit_price", "total_amount"), "seq", "left")
              .select("seq",
                      F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
                      F.when(~F.col("valid"), F.array_join("reasons", "; "))
                      .when(F.col("accepted"), F.lit("admitted from stock"))
                      .otherwise(F.format_string("only %d units in stock", F.col("available"))).alias("reason"),
                      "unit_price", "total_amount", F.col("available").alias("stock_before")))
    new_sales, new_products = M.post_sales(t.purchases, t.products, admitted, checked)
    version = write_version(spark, new_work_dir(spark, "post_sale_requests"),
                            {"sales_added": new_sales, "products": new_products,
                             "quarantine": checked.where(~F.col("valid"))}, kind="post_sale_requests")
    return status, version


def post_sales_and_reorder(spark: SparkSession, root: str, span: int = A.DEFAULT_SPAN, days: int = 60) -> DataFrame:
    """Post the arriving sale requests, then advise reorders from the sales and stock that were written."""
    t = Tables(spark, root)
    posted = read_version(spark, _post(spark, t, span)[1])
    added, products = posted["sales_added"], posted["products"]
    known = known_sales(t.purchases.select(*added.columns).unionByName(added), products, t.customers)
    velocity = cut_lineage(I.product_velocity(known, products, days), "velocity")
    advice = I.inventory_advice(I.stock_cover(velocity, products), I.slow_movers(products, known, days, velocity))
    units = added.groupBy("product_id").agg(F.sum("quantity").alias("posted_units"))
    return advice.join(units, "product_id", "left").select(
        "product_id", "product_name", "type", "priority", "current_stock", "days_until_stockout", "avg_daily_sales",
        "recommended_order", F.coalesce("posted_units", F.lit(0)).cast("bigint").alias("posted_units"))


def reverse_double_submissions(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Delete sales entered twice within ``seconds`` and return their units to
    stock; the new sales and products tables are written as one version."""
    t = Tables(spark, root)
    copies = cut_lineage(M.double_submissions(t.purchases, seconds), "double_submissions")
    remaining, new_products, gained = M.reverse_sales(t.purchases, t.products, copies)
    write_version(spark, new_work_dir(spark, "reverse_double_submissions"),
                  {"sales": remaining, "products": new_products}, kind="reverse_double_submissions")
    return gained


def apply_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """New catalogue after a batch of inserts, updates and deletes; rejected
    changes are quarantined with reasons in the same version."""
    t = Tables(spark, root)
    result, rejected = M.apply_product_changes(t.products, t.product_changes)
    version = write_version(spark, new_work_dir(spark, "apply_product_changes"),
                            {"products": result, "quarantine": rejected}, kind="apply_product_changes")
    return spark.read.parquet(f"{version}/products")


def catalogue_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each product went through in a batch of changes, so that past names and prices are not lost."""
    t = Tables(spark, root)
    return M.catalogue_history(t.products, t.product_changes)


def unify_category_names(spark: SparkSession, root: str) -> DataFrame:
    """Give products typed under different spellings of one category the common one; the new
    catalogue is written as a version.  Returns the products that changed."""
    products = Tables(spark, root).products
    unified = cut_lineage(M.unify_categories(products), "unified_categories")
    write_version(spark, new_work_dir(spark, "unify_category_names"),
                  {"products": unified.withColumn("category", F.col("new_category")).select(*products.columns)},
                  kind="unify_category_names")
    return unified.where(~F.col("category").eqNullSafe(F.col("new_category"))).select(
        "product_id", F.col("category").alias("old_category"), "new_category")


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge customers entered twice under one email and move their sales to the oldest record; both
    tables are written as one version.  Returns the customers that absorbed others."""
    t = Tables(spark, root)
    merged = cut_lineage(M.duplicate_customers(t.customers), "duplicate_customers")
    sales = t.purchases.join(merged, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")).select(*t.purchases.columns)
    version = write_version(spark, new_work_dir(spark, "merge_duplicate_customers"),
                            {"customers": M.delete_customers(t.customers, merged), "sales": sales},
                            kind="merge_duplicate_customers")
    groups = merged.groupBy(F.col("kept_id").alias("customer_id")).agg(F.sort_array(F.collect_list("customer_id")).alias("merged_ids"))
    totals = read_version(spark, version)["sales"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    return groups.join(totals, "customer_id", "left").select(
        "customer_id", "merged_ids", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def apply_customer_edits(spark: SparkSession, root: str) -> DataFrame:
    """New customers table after a batch with unique emails enforced; rejected
    edits are quarantined with reasons in the same version."""
    t = Tables(spark, root)
    result, rejected = M.apply_customer_edits(t.customers, t.customer_edits)
    version = write_version(spark, new_work_dir(spark, "apply_customer_edits"),
                            {"customers": result, "quarantine": rejected}, kind="apply_customer_edits")
    return spark.read.parquet(f"{version}/customers")


VALIDATE_PRODUCTS_SQL = """
SELECT seq, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT seq, list_filter([
    CASE WHEN name IS NULL OR name = '' THEN 'name is required' END,
    CASE WHEN category IS NULL OR category = '' THEN 'category is required' END,
    CASE WHEN price IS NULL OR price < 0.01 THEN 'price must be at least 0.01' END,
    CASE WHEN stock IS NULL OR stock < 0 THEN 'stock must be zero or more' END], lambda x: x IS NOT NULL) AS r
  FROM product_changes WHERE op IN ('insert', 'update'))
"""

VALIDATE_CUSTOMERS_SQL = """
SELECT seq, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT seq, list_filter([
    CASE WHEN name IS NULL OR name = '' THEN 'name is required' END,
    CASE WHEN email IS NULL OR email = '' THEN 'email is required' END,
    CASE WHEN gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other')
         THEN 'gender must be Male, Female or Other' END,
    CASE WHEN age IS NOT NULL AND age NOT BETWEEN 1 AND 120 THEN 'age must be between 1 and 120' END],
    lambda x: x IS NOT NULL) AS r
  FROM customer_edits WHERE op IN ('insert', 'update'))
"""

_VALID_REQUESTS = """
req AS (SELECT DISTINCT ON (seq) * FROM sale_requests ORDER BY seq),
chk AS (SELECT r.*, (r.product_id IS NOT NULL AND r.customer_id IS NOT NULL AND r.quantity IS NOT NULL
                     AND r.sale_date IS NOT NULL AND r.quantity >= 1
                     AND r.product_id IN (SELECT product_id FROM products)
                     AND r.customer_id IN (SELECT customer_id FROM customers)) AS valid FROM req r)
"""

VALIDATE_SALES_SQL = f"""WITH {_VALID_REQUESTS},
rs AS (SELECT seq, list_filter([
    CASE WHEN product_id IS NULL THEN 'product is required' END,
    CASE WHEN customer_id IS NULL THEN 'customer is required' END,
    CASE WHEN quantity IS NULL THEN 'quantity is required' END,
    CASE WHEN sale_date IS NULL THEN 'sale date is required' END,
    CASE WHEN quantity < 1 THEN 'quantity must be at least 1' END,
    CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
         THEN 'unknown product' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
         THEN 'unknown customer' END], lambda x: x IS NOT NULL) AS r FROM req)
SELECT seq, len(r) = 0 AS valid, r AS reasons FROM rs"""

PRICE_SALES_SQL = f"""WITH {_VALID_REQUESTS}
SELECT c.seq, c.product_id, c.quantity, p.price AS unit_price,
       CAST(p.price * c.quantity AS DECIMAL(18,2)) AS total_amount
FROM chk c JOIN products p USING (product_id) WHERE c.valid"""

ADMIT_SALES_SQL = f"""WITH RECURSIVE {_VALID_REQUESTS.strip()},
v AS (SELECT seq, product_id, quantity, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS i
      FROM chk WHERE valid),
walk AS (
  SELECT v.product_id, v.i, v.seq, p.stock >= v.quantity AS accepted, p.stock AS available,
         CASE WHEN p.stock >= v.quantity THEN p.stock - v.quantity ELSE p.stock END AS left_after
  FROM v JOIN products p USING (product_id) WHERE v.i = 1
  UNION ALL
  SELECT v.product_id, v.i, v.seq, w.left_after >= v.quantity, w.left_after,
         CASE WHEN w.left_after >= v.quantity THEN w.left_after - v.quantity ELSE w.left_after END
  FROM walk w JOIN v ON v.product_id = w.product_id AND v.i = w.i + 1)
SELECT seq, accepted, available FROM walk"""

UNIFY_CATEGORY_NAMES_SQL = """
WITH s AS (SELECT translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k, trim(category, ' ') AS t, count(*) AS n FROM products GROUP BY ALL),
c AS (SELECT k, t FROM s QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, t) = 1)
SELECT p.product_id, p.category AS old_category, c.t AS new_category
FROM products p JOIN c ON translate(trim(p.category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = c.k WHERE p.category <> c.t
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH e AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS kept
           FROM customers WHERE trim(email, ' ') <> ''),
g AS (SELECT kept, list(customer_id ORDER BY customer_id) FILTER (WHERE customer_id <> kept) AS merged_ids
      FROM e GROUP BY kept HAVING count(*) > 1)
SELECT g.kept AS customer_id, g.merged_ids, count(s.sale_id) AS sales,
       CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM g JOIN e USING (kept) LEFT JOIN purchases s ON s.customer_id = e.customer_id GROUP BY g.kept, g.merged_ids
"""

REVERSE_DOUBLE_SUBMISSIONS_SQL = """
WITH dup AS (
  SELECT b.sale_id, b.product_id, b.quantity FROM purchases b
  WHERE EXISTS (SELECT 1 FROM purchases a
                WHERE a.sale_id < b.sale_id AND a.product_id = b.product_id AND a.customer_id = b.customer_id
                  AND a.quantity = b.quantity AND a.unit_price = b.unit_price AND a.sale_date = b.sale_date
                  AND b.created_at >= a.created_at AND b.created_at <= a.created_at + INTERVAL 60 SECOND))
SELECT d.product_id, CAST(sum(d.quantity) AS BIGINT) AS restored_units, CAST(p.stock + sum(d.quantity) AS BIGINT) AS stock
FROM dup d JOIN products p USING (product_id) GROUP BY d.product_id, p.stock
"""

POST_SALE_REQUESTS_SQL = f"""WITH RECURSIVE {_VALID_REQUESTS.strip()},
rs AS (SELECT seq, list_filter([
    CASE WHEN product_id IS NULL THEN 'product is required' END,
    CASE WHEN customer_id IS NULL THEN 'customer is required' END,
    CASE WHEN quantity IS NULL THEN 'quantity is required' END,
    CASE WHEN sale_date IS NULL THEN 'sale date is required' END,
    CASE WHEN quantity < 1 THEN 'quantity must be at least 1' END,
    CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
         THEN 'unknown product' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
         THEN 'unknown customer' END], lambda x: x IS NOT NULL) AS r FROM req),
v AS (SELECT seq, product_id, quantity, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS i
      FROM chk WHERE valid),
walk AS (
  SELECT v.product_id, v.i, v.seq, p.stock >= v.quantity AS accepted, p.stock AS available,
         CASE WHEN p.stock >= v.quantity THEN p.stock - v.quantity ELSE p.stock END AS left_after
  FROM v JOIN products p USING (product_id) WHERE v.i = 1
  UNION ALL
  SELECT v.product_id, v.i, v.seq, w.left_after >= v.quantity, w.left_after,
         CASE WHEN w.left_after >= v.quantity THEN w.left_after - v.quantity ELSE w.left_after END
  FROM walk w JOIN v ON v.product_id = w.product_id AND v.i = w.i + 1)
SELECT rs.seq, CASE WHEN w.accepted THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN len(rs.r) > 0 THEN array_to_string(rs.r, '; ') WHEN w.accepted THEN 'admitted from stock'
            ELSE 'only ' || w.available || ' units in stock' END AS reason,
       CASE WHEN w.seq IS NOT NULL THEN p.price END AS unit_price,
       CASE WHEN w.seq IS NOT NULL THEN CAST(p.price * c.quantity AS DECIMAL(18,2)) END AS total_amount,
       w.available AS stock_before
FROM rs JOIN chk c USING (seq) LEFT JOIN walk w USING (seq) LEFT JOIN products p ON p.product_id = w.product_id"""

REJECTED_REQUEST_REASONS_SQL = f"""{VALIDATE_SALES_SQL.replace("SELECT seq, len(r) = 0 AS valid, r AS reasons FROM rs",
    "SELECT reason, count(*) AS requests FROM (SELECT unnest(r) AS reason FROM rs) GROUP BY reason")}"""
