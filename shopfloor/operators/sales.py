"""Sales joins, filters and row-level reports.

A sale row names a product and a customer by id.  Deleted products or
customers leave "orphan" sales behind (foreign keys are not enforced), so
every report states whether it counts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAIL_COLUMNS = ["sale_id", "product_id", "customer_id", "quantity", "unit_price",
                  "total_amount", "sale_date", "product_name", "category", "customer_name"]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def known_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose product and customer both still exist (sale columns only).

    Two semi joins against the key columns alone; adaptive execution
    broadcasts the key sets when they are small and splits hot keys otherwise.
    Aggregations then run on sales before any attribute join.
    """
    return (sales
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def sales_detail(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales with current product name and category and customer name; orphans dropped.

    Tasks hash their own part of the products or customers.  Sent to every task, all of them could take gigabytes in each.
    """
    p = products.select("product_id", F.col("name").alias("product_name"), "category")
    c = customers.select("customer_id", F.col("name").alias("customer_name"))
    return sales.join(p.hint("shuffle_hash"), "product_id", "inner").join(c.hint("shuffle_hash"), "customer_id", "inner").select(*DETAIL_COLUMNS)


def filter_date_range(df: DataFrame, start, end, column: str = "sale_date") -> DataFrame:
    """Rows with ``start <= column <= end``; a plain range on the bare column
    so Parquet row-group statistics can skip data."""
    return df.where(F.col(column).between(_date(start), _date(end)))


def filter_category(df: DataFrame, category: str | None = None) -> DataFrame:
    """Exact category match; ``None`` keeps every category."""
    if category is None:
        return df
    return df.where(F.col("category") == F.lit(category))


def month_bounds(as_of) -> tuple[Column, Column]:
    start = F.trunc(_date(as_of), "month")
    return start, F.add_months(start, 1)


def filter_month(df: DataFrame, as_of, column: str = "sale_date") -> DataFrame:
    """Rows in the calendar month of ``as_of``, later days of the month included."""
    start, stop = month_bounds(as_of)
    return df.where((F.col(column) >= start) & (F.col(column) < stop))


def sales_report(detail: DataFrame, start, end) -> DataFrame:
    """Detail rows in a date range, newest first, ties by sale id."""
    return filter_date_range(detail, start, end).orderBy(F.desc("sale_date"), "sale_id")


def orphan_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose product or customer no longer exists, with existence flags."""
    p = products.select("product_id", F.lit(True).alias("_p"))
    c = customers.select("customer_id", F.lit(True).alias("_c"))
    flagged = (sales.select("sale_id", "product_id", "customer_id", "total_amount")
               .join(p, "product_id", "left").join(c, "customer_id", "left")
               .select("sale_id",
                       F.col("_p").isNull().alias("product_missing"),
                       F.col("_c").isNull().alias("customer_missing"),
                       "total_amount"))
    return flagged.where(F.col("product_missing") | F.col("customer_missing"))


def products_report(products: DataFrame) -> DataFrame:
    return products.orderBy("name", "product_id")


def customers_report(customers: DataFrame) -> DataFrame:
    return customers.orderBy("name", "customer_id")


def low_stock(products: DataFrame, threshold: int = 10) -> DataFrame:
    return (products.where(F.col("stock") <= threshold)
            .select("product_id", "name", "category", "stock"))
