"""Dashboard and report jobs: KPIs, revenue breakdowns, catalogue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions.binning import equal_width_histogram
from shopfloor.operators import kpis as K
from shopfloor.operators import sales as S
from shopfloor.session import new_work_dir
from shopfloor.sources.files import export_csv
from shopfloor.sources.tables import Tables

REPORT_START, REPORT_END = "2024-01-01", "2024-12-31"


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sales with current product and customer names; orphans dropped."""
    t = Tables(spark, root)
    return S.sales_detail(t.purchases, t.products, t.customers)


SALES_DETAIL_SQL = """
SELECT s.sale_id, s.product_id, s.customer_id, s.quantity, s.unit_price, s.total_amount, s.sale_date,
       p.name AS product_name, p.category, c.name AS customer_name
FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
"""


def top_products_by_revenue(spark: SparkSession, root: str, start: str = REPORT_START,
                            end: str = REPORT_END, category: str = "Kitchen", k: int = 10) -> DataFrame:
    """The ``k`` product names earning most in one exact category over a date range."""
    t = Tables(spark, root)
    chosen = S.filter_category(t.products, category)
    known = S.filter_date_range(S.known_sales(t.purchases, chosen, t.customers), start, end)
    return K.top_products(known, chosen, None, k)


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT p.name AS product_name, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue
FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
WHERE s.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND p.category = 'Kitchen'
GROUP BY p.name ORDER BY revenue DESC, product_name LIMIT 10
"""


def filtered_dashboard(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The revenue charts of the dashboard for all categories together and for each one alone."""
    t = Tables(spark, root)
    known = S.filter_date_range(S.known_sales(t.purchases, t.products, t.customers), start, end)
    return K.revenue_charts(known, t.products)


FILTERED_DASHBOARD_SQL = """
WITH d AS (SELECT s.sale_date, s.total_amount, p.name, p.category
           FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
           WHERE s.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
e AS (SELECT 'all' AS scope, '' AS setting, * FROM d UNION ALL SELECT 'category', category, * FROM d),
r AS (SELECT scope, setting, 'trend' AS chart, CAST(sale_date AS VARCHAR) AS label, sum(total_amount) AS revenue FROM e GROUP BY ALL
      UNION ALL SELECT scope, setting, 'categories', category, sum(total_amount) FROM e GROUP BY ALL
      UNION ALL (SELECT scope, setting, 'products', name, sum(total_amount) AS v FROM e GROUP BY scope, setting, name
                 QUALIFY row_number() OVER (PARTITION BY scope, setting ORDER BY v DESC, name) <= 10))
SELECT scope, setting AS category, chart, label, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM r
"""


def dashboard_kpis(spark: SparkSession, root: str, as_of: str = "2024-12-15") -> DataFrame:
    """One row of headline figures for the dashboard sidebar."""
    t = Tables(spark, root)
    return K.kpis(t.purchases, t.products, t.customers, as_of)


DASHBOARD_KPIS_SQL = """
WITH units AS (SELECT product_id, sum(quantity) AS units FROM purchases GROUP BY product_id),
best AS (SELECT p.name FROM units u JOIN products p USING (product_id)
         ORDER BY u.units DESC, u.product_id LIMIT 1)
SELECT CAST(coalesce((SELECT sum(total_amount) FROM purchases), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce((SELECT sum(total_amount) FROM purchases
                      WHERE sale_date >= DATE '2024-12-01' AND sale_date < DATE '2025-01-01'), 0)
            AS DECIMAL(28,2)) AS month_revenue,
       (SELECT count(*) FROM customers) AS total_customers,
       coalesce((SELECT name FROM best), 'No sales yet') AS best_seller
"""


def daily_revenue(spark: SparkSession, root: str, start: str = REPORT_START,
                  end: str = REPORT_END) -> DataFrame:
    """Revenue per day in a date range over sales with a known product and customer."""
    t = Tables(spark, root)
    return K.daily_revenue(S.filter_date_range(S.known_sales(t.purchases, t.products, t.customers),
                                               start, end))


DAILY_REVENUE_SQL = """
SELECT s.sale_date, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue
FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
WHERE s.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY s.sale_date
"""


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per exact category text and its share of all known revenue."""
    t = Tables(spark, root)
    return K.category_revenue(S.known_sales(t.purchases, t.products, t.customers), t.products)


CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (
  SELECT p.category, sum(s.total_amount) AS revenue
  FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
  GROUP BY p.category)
SELECT category, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM c
"""


def age_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Age distribution of all customers in equal-width bins."""
    t = Tables(spark, root)
    return equal_width_histogram(t.customers, "age", bins, count_name="customers")


AGE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi,
                  (max(age)::DOUBLE - min(age)::DOUBLE) / 10.0 AS w FROM customers WHERE age IS NOT NULL),
x AS (SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(floor((c.age - b.lo) / b.w) + 1, 10) END::INT AS bin,
             b.lo, b.w
      FROM customers c, b WHERE c.age IS NOT NULL)
SELECT bin, lo + (bin - 1) * w AS lower, lo + (bin - 1) * w + w AS upper, count(*) AS customers
FROM x GROUP BY bin, lo, w
"""


def sales_report(spark: SparkSession, root: str, start: str = "2024-07-01",
                 end: str = "2024-09-30") -> DataFrame:
    """Detail sales in a date range, newest first; also exported as headed CSV."""
    t = Tables(spark, root)
    report = S.sales_report(S.sales_detail(t.purchases, t.products, t.customers), start, end)
    export_csv(report, f"{new_work_dir(spark, 'sales_report')}/sales")
    return report


SALES_REPORT_SQL = """
SELECT s.sale_id, s.product_id, s.customer_id, s.quantity, s.unit_price, s.total_amount, s.sale_date,
       p.name AS product_name, p.category, c.name AS customer_name
FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
WHERE s.sale_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
ORDER BY s.sale_date DESC, s.sale_id
"""


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month over all recorded sales, orphans included."""
    return K.monthly_revenue(Tables(spark, root).purchases)


MONTHLY_REVENUE_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM purchases GROUP BY 1
"""


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category texts present in the catalogue, sold or not."""
    return K.distinct_categories(Tables(spark, root).products)


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM products"


def sales_summary(spark: SparkSession, root: str, start: str = REPORT_START,
                  end: str = REPORT_END) -> DataFrame:
    """Revenue, sale count, mean sale and units over a date range."""
    t = Tables(spark, root)
    return K.sales_summary(S.filter_date_range(S.known_sales(t.purchases, t.products, t.customers),
                                               start, end))


SALES_SUMMARY_SQL = """
SELECT CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue, count(*) AS transactions,
       CAST(sum(s.total_amount) AS DOUBLE) / nullif(count(*), 0) AS mean_sale,
       CAST(sum(s.quantity) AS BIGINT) AS units
FROM purchases s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
WHERE s.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of products, customers, sales and users."""
    t = Tables(spark, root)
    return K.table_counts({"products": t.products, "customers": t.customers,
                           "sales": t.purchases, "users": t.users})


TABLE_COUNTS_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sales', count(*) FROM purchases
UNION ALL SELECT 'users', count(*) FROM users
"""


def best_selling_product(spark: SparkSession, root: str) -> DataFrame:
    """The existing product with the most units sold; ties to the lower id."""
    t = Tables(spark, root)
    return K.best_selling_product(t.purchases, t.products)


BEST_SELLING_PRODUCT_SQL = """
SELECT u.product_id, p.name, CAST(u.units AS BIGINT) AS units
FROM (SELECT product_id, sum(quantity) AS units FROM purchases GROUP BY product_id) u
JOIN products p USING (product_id)
ORDER BY u.units DESC, u.product_id LIMIT 1
"""


def products_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue by name, exported as headed CSV."""
    report = S.products_report(Tables(spark, root).products)
    export_csv(report, f"{new_work_dir(spark, 'products_report')}/products")
    return report


PRODUCTS_REPORT_SQL = "SELECT * FROM products ORDER BY name, product_id"


def customers_report(spark: SparkSession, root: str) -> DataFrame:
    """All customers by name, exported as headed CSV (quotes and newlines kept)."""
    report = S.customers_report(Tables(spark, root).customers)
    export_csv(report, f"{new_work_dir(spark, 'customers_report')}/customers")
    return report


CUSTOMERS_REPORT_SQL = "SELECT * FROM customers ORDER BY name, customer_id"


def low_stock(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Products with at most ``threshold`` units on hand."""
    return S.low_stock(Tables(spark, root).products, threshold)


LOW_STOCK_SQL = "SELECT product_id, name, category, stock FROM products WHERE stock <= 10"


def orphan_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose product or customer is gone, with their revenue."""
    t = Tables(spark, root)
    return S.orphan_sales(t.purchases, t.products, t.customers)


ORPHAN_SALES_REPORT_SQL = """
SELECT s.sale_id, p.product_id IS NULL AS product_missing, c.customer_id IS NULL AS customer_missing,
       s.total_amount
FROM purchases s LEFT JOIN products p USING (product_id) LEFT JOIN customers c USING (customer_id)
WHERE p.product_id IS NULL OR c.customer_id IS NULL
"""


def price_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per existing product: sales recorded at a unit price other than the
    current one, with their revenue as recorded and at the current price.

    Sales are reduced per (product, recorded price) before the catalogue join,
    so the join sees one row per price a product has been sold at.
    """
    from pyspark.sql import functions as F
    t = Tables(spark, root)
    per_price = t.purchases.groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_recorded"))
    drift = (per_price.join(t.products.select("product_id", "price"), "product_id", "inner")
             .where(F.col("unit_price") != F.col("price")))
    return drift.groupBy("product_id", "price").agg(
        F.sum("_n").alias("drifted_sales"), F.sum("_units").alias("drifted_units"),
        F.sum("_recorded").cast(K.MONEY).alias("recorded_revenue"),
        F.sum(F.col("price") * F.col("_units")).cast(K.MONEY).alias("revenue_at_current_price")
    ).withColumnRenamed("price", "current_price")


PRICE_DRIFT_REPORT_SQL = """
SELECT s.product_id, p.price AS current_price, count(*) AS drifted_sales, CAST(sum(s.quantity) AS BIGINT) AS drifted_units,
       CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS recorded_revenue,
       CAST(sum(p.price * s.quantity) AS DECIMAL(28,2)) AS revenue_at_current_price
FROM purchases s JOIN products p USING (product_id)
WHERE s.unit_price <> p.price
GROUP BY s.product_id, p.price
"""
