"""Headline figures and grouped revenue breakdowns.

Money is summed as decimal so totals never depend on partition order.
Grouped figures keyed by a product attribute are aggregated per product id
first (a partial + final aggregate on the fact table) and only then joined to
the catalogue, so the join sees one row per product instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.sales import filter_month, month_bounds
from shopfloor.session import cut_lineage

MONEY = "decimal(28,2)"


def money_sum(column: str = "total_amount"):
    return F.sum(column).cast(MONEY)



def total_sales(sales: DataFrame) -> DataFrame:
    """One row: revenue over all sales (orphans included); 0 when empty."""
    return sales.agg(F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("total_revenue"))


def monthly_total(sales: DataFrame, as_of) -> DataFrame:
    """One row: revenue in the calendar month of ``as_of``; 0 when none."""
    return total_sales(filter_month(sales, as_of)).withColumnRenamed("total_revenue", "month_revenue")


def best_selling_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The product id with the most units among sales of existing products;
    ties go to the lower id.  No row when there is no such sale."""
    units = sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    ranked = units.join(products.select("product_id", "name"), "product_id", "inner")
    return ranked.orderBy(F.desc("units"), "product_id").limit(1).select("product_id", "name", "units")


def kpis(sales: DataFrame, products: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """One row: all-time revenue, revenue in the month of ``as_of``, customer
    count and best seller name (``No sales yet`` when none).

    Both revenue figures come from one scan with a conditional sum.
    """
    start, stop = month_bounds(as_of)
    in_month = (F.col("sale_date") >= start) & (F.col("sale_date") < stop)
    revenue = sales.agg(
        F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(in_month, F.col("total_amount"))).cast(MONEY),
                   F.lit(0).cast(MONEY)).alias("month_revenue"))
    people = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    units = sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    best = (units.join(products.select("product_id", "name"), "product_id", "inner")
            .agg(F.max_by("name", F.struct(F.col("units"), -F.col("product_id"))).alias("best_seller"))
            .select(F.coalesce("best_seller", F.lit("No sales yet")).alias("best_seller")))
    return (revenue.crossJoin(F.broadcast(people)).crossJoin(F.broadcast(best))
            .select("total_revenue", "month_revenue", "total_customers", "best_seller"))


def daily_revenue(known: DataFrame) -> DataFrame:
    """Revenue per sale date; dates without sales are absent."""
    return known.groupBy("sale_date").agg(money_sum().alias("revenue"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month (``yyyy-MM``) of all sales."""
    return (sales.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
            .agg(money_sum().alias("revenue")))


def category_revenue(known: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per exact category text and its share of the total."""
    per_product = known.groupBy("product_id").agg(F.sum("total_amount").alias("revenue"))
    per_cat = (per_product.join(products.select("product_id", "category"), "product_id", "inner")
               .groupBy("category").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    total = per_cat.agg(F.sum("revenue").cast("double").alias("_total"))
    return (per_cat.crossJoin(F.broadcast(total))
            .select("category", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("_total")).alias("share")))


def top_products(known: DataFrame, products: DataFrame, category: str | None, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most revenue, namesakes merged;
    ties by name.  Aggregated per id before the catalogue join."""
    per_product = known.groupBy("product_id").agg(F.sum("total_amount").alias("revenue"))
    catalogue = products.select("product_id", F.col("name").alias("product_name"), "category")
    if category is not None:
        catalogue = catalogue.where(F.col("category") == F.lit(category))
    by_name = (per_product.join(catalogue, "product_id", "inner")
               .groupBy("product_name").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    return by_name.orderBy(F.desc("revenue"), "product_name").limit(k)


def distinct_categories(products: DataFrame) -> DataFrame:
    return products.select("category").distinct()


def sales_summary(known: DataFrame) -> DataFrame:
    """One row: revenue, transactions, mean sale (NULL when none) and units."""
    return known.agg(money_sum().alias("revenue"),
                     F.count(F.lit(1)).alias("transactions"),
                     F.sum("quantity").alias("units")).select(
        "revenue", "transactions",
        F.try_divide(F.col("revenue").cast("double"), F.col("transactions")).alias("mean_sale"),
        "units")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (a union of one-row counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def revenue_charts(known: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Revenue per day, per category and of the ``k`` best product names, for all sales (scope ``all``) and for each category alone.

    Sales are summed per product and day before they are copied to the charts they appear in.
    """
    daily = known.groupBy("product_id", "sale_date").agg(F.sum("total_amount").alias("revenue")).join(
        products.select("product_id", "name", "category"), "product_id")
    settings = F.array(F.struct(F.lit("all").alias("scope"), F.lit("").alias("setting")),
                       F.struct(F.lit("category").alias("scope"), F.col("category").alias("setting")))
    labels = F.create_map(F.lit("trend"), F.col("sale_date").cast("string"), F.lit("products"), F.col("name"), F.lit("categories"), F.col("category"))
    cells = daily.select("revenue", labels.alias("labels"), F.inline(settings)).select(
        "scope", F.col("setting").alias("category"), F.explode("labels").alias("chart", "label"), "revenue").groupBy(
        "scope", "category", "chart", "label").agg(money_sum("revenue").alias("revenue"))
    cells = cut_lineage(cells, "charts")
    best = Window.partitionBy("scope", "category").orderBy(F.desc("revenue"), "label")
    top = cells.where("chart = 'products'").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
    return cells.where("chart <> 'products'").unionByName(top)
