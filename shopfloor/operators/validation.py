"""Entry rules for catalogue, customer and sale rows.

Each check returns the input key with ``valid`` and ``reasons`` (one text per
failed rule, empty when valid).  Rejected rows are data, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENDERS = ["Male", "Female", "Other"]


def _blank(c: Column) -> Column:
    """NULL or the empty string; white space counts as text."""
    return c.isNull() | (c == "")


def _reasons(*rules: tuple[Column, str]) -> Column:
    return F.filter(F.array(*[F.when(bad, F.lit(text)) for bad, text in rules]), lambda x: x.isNotNull())


def product_rules() -> Column:
    return _reasons(
        (_blank(F.col("name")), "name is required"),
        (_blank(F.col("category")), "category is required"),
        (F.col("price").isNull() | (F.col("price") < F.lit(0.01).cast("decimal(18,2)")),
         "price must be at least 0.01"),
        (F.col("stock").isNull() | (F.col("stock") < 0), "stock must be zero or more"))


def customer_rules() -> Column:
    return _reasons(
        (_blank(F.col("name")), "name is required"),
        (_blank(F.col("email")), "email is required"),
        (F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS),
         "gender must be Male, Female or Other"),
        (F.col("age").isNotNull() & ~F.col("age").between(1, 120), "age must be between 1 and 120"))


def with_reasons(df: DataFrame, rules: Column) -> DataFrame:
    return df.withColumn("reasons", rules).withColumn("valid", F.size("reasons") == 0)


def validate_products(changes: DataFrame) -> DataFrame:
    """Inserts and updates of a catalogue batch checked against the entry rules."""
    rows = changes.where(F.col("op").isin("insert", "update"))
    return with_reasons(rows, product_rules()).select("seq", "valid", "reasons")


def validate_customers(edits: DataFrame) -> DataFrame:
    """Inserts and updates of a customer batch checked against the entry rules
    (email format and uniqueness are checked when the batch is applied)."""
    rows = edits.where(F.col("op").isin("insert", "update"))
    return with_reasons(rows, customer_rules()).select("seq", "valid", "reasons")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies share their seq and are dropped."""
    return requests.dropDuplicates(["seq"])


def validate_sales(requests: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sale requests (one per seq) with missing fields, bad quantities and
    unknown products or customers flagged; back-dated and future dates pass."""
    r = distinct_requests(requests)
    p = products.select("product_id", F.lit(True).alias("_p"))
    c = customers.select("customer_id", F.lit(True).alias("_c"))
    joined = r.join(p, "product_id", "left").join(c, "customer_id", "left")
    rules = _reasons(
        (F.col("product_id").isNull(), "product is required"),
        (F.col("customer_id").isNull(), "customer is required"),
        (F.col("quantity").isNull(), "quantity is required"),
        (F.col("sale_date").isNull(), "sale date is required"),
        (F.col("quantity") < 1, "quantity must be at least 1"),
        (F.col("product_id").isNotNull() & F.col("_p").isNull(), "unknown product"),
        (F.col("customer_id").isNotNull() & F.col("_c").isNull(), "unknown customer"))
    return with_reasons(joined, F.coalesce(rules, F.array().cast("array<string>"))).drop("_p", "_c")


def price_sales(checked: DataFrame, products: DataFrame) -> DataFrame:
    """Valid requests priced at the product's current price; total = price x quantity."""
    valid = checked.where("valid")
    priced = valid.join(products.select("product_id", F.col("price").alias("unit_price")), "product_id", "inner")
    return priced.select("seq", "product_id", "quantity", "unit_price",
                         (F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)").alias("total_amount"))
