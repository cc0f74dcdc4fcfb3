"""Batch table maintenance: catalogue and customer edit batches, sale
posting and reversal.

A batch is a DataFrame of changes ordered by ``seq``.  Its effect equals
applying the changes one by one, but it is computed with set operations:
every id has an existence interval (from the start, or from the seq of the
insert that created it, until its first delete after that), and the values
it ends with are those of its last valid update inside the interval.  New
ids continue from the table's high-water mark in the order of accepted
inserts, so they are never reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.ranking import metric_positions
from shopfloor.operators.validation import customer_rules, product_rules, with_reasons
from shopfloor.session import cut_lineage

NO_START = -(1 << 62)
PRODUCT_FIELDS = ["name", "category", "price", "stock", "description"]
CUSTOMER_FIELDS = ["name", "email", "phone", "address", "gender", "age"]


def assign_ids(rows: DataFrame, high_water: DataFrame, id_col: str) -> DataFrame:
    """Give rows ``id_col`` = high-water mark + their 1-based position by seq.

    ``high_water`` is a one-row frame with column ``_hw``; positions come
    from the distributed exact ranking, not from a single-partition window.
    """
    pos = metric_positions(rows.select("seq"), "seq", ["seq"]).select("seq", "k")
    return (rows.join(pos, "seq", "inner").crossJoin(F.broadcast(high_water))
            .withColumn(id_col, (F.col("_hw") + F.col("k")).cast("bigint")).drop("k", "_hw"))


def _high_water(table: DataFrame, id_col: str) -> DataFrame:
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_hw"))


def _apply(base: DataFrame, inserts: DataFrame, changes: DataFrame, id_col: str, fields: list[str]) -> DataFrame:
    """Final rows after valid ``inserts`` (with ids) and valid updates / all
    deletes in ``changes`` (``seq, op, id, fields``)."""
    starts = (base.select(id_col, *fields, F.lit(NO_START).cast("bigint").alias("_start"))
              .unionByName(inserts.select(id_col, *fields, F.col("seq").alias("_start"))))
    ops = changes.join(starts.select(id_col, "_start"), id_col, "inner").where(F.col("seq") > F.col("_start"))
    upd = F.col("op") == "update"
    effects = ops.groupBy(id_col).agg(
        F.min(F.when(F.col("op") == "delete", F.col("seq"))).alias("_deleted"),
        F.max_by(F.when(upd, F.struct(*fields)), F.when(upd, F.col("seq"))).alias("_last"),
        F.max(F.when(upd, F.col("seq"))).alias("_last_seq"))
    merged = starts.join(effects, id_col, "left").where(F.col("_deleted").isNull())
    changed = F.col("_last_seq").isNotNull()
    return merged.select(id_col, *[F.when(changed, F.col(f"_last.{f}")).otherwise(F.col(f)).alias(f)
                                   for f in fields])


def _checked_product_changes(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid inserts with their new ids, valid updates and all deletes, and the rejected changes with reasons."""
    known_op = F.col("op").isin("insert", "update", "delete")
    checked = with_reasons(changes.where(F.col("op").isin("insert", "update")), product_rules())
    rejected = (checked.where(~F.col("valid")).select("seq", "op", "product_id", "reasons")
                .unionByName(changes.where(~known_op | F.col("op").isNull())
                             .select("seq", "op", "product_id",
                                     F.array(F.lit("unknown operation")).alias("reasons"))))
    inserts = assign_ids(checked.where(F.col("valid") & (F.col("op") == "insert")).drop("product_id"),
                         _high_water(products, "product_id"), "product_id")
    edits = (checked.where(F.col("valid") & (F.col("op") == "update"))
             .select("seq", "op", "product_id", *PRODUCT_FIELDS)
             .unionByName(changes.where(F.col("op") == "delete").select("seq", "op", "product_id", *PRODUCT_FIELDS)))
    return inserts, edits, rejected


def apply_product_changes(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New catalogue after a batch, and the quarantined changes with reasons.

    Valid inserts get new ids; valid updates replace all five editable
    columns (a NULL description included) of a product that exists at that
    moment; deletes remove; invalid changes and unknown ops are skipped.
    """
    inserts, edits, rejected = _checked_product_changes(products, changes)
    result = _apply(products.select("product_id", *PRODUCT_FIELDS), inserts, edits, "product_id", PRODUCT_FIELDS)
    return result.select("product_id", *PRODUCT_FIELDS), rejected


def catalogue_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each product in a batch: its values, and the seqs of the changes that began and ended it.

    Changes take effect as in :func:`apply_product_changes`.  ``from_seq`` is null for products as stored before the batch,
    ``to_seq`` for versions still current.
    """
    inserts, edits, _ = _checked_product_changes(products, changes)
    first = products.select("product_id", *PRODUCT_FIELDS, F.lit(NO_START).cast("bigint").alias("seq")).unionByName(
        inserts.select("product_id", *PRODUCT_FIELDS, "seq"))
    deletes = edits.where("op = 'delete'").select("product_id", "seq")
    alive = _existing_at(first.select("product_id", F.col("seq").alias("_start")), deletes, "product_id")
    updates = edits.where("op = 'update'").join(alive, "product_id").where(
        (F.col("seq") > F.col("_start")) & (F.col("_gone").isNull() | (F.col("seq") < F.col("_gone"))))
    rows = first.join(alive.select("product_id", "_gone"), "product_id").unionByName(
        updates.select("product_id", *PRODUCT_FIELDS, "seq", "_gone"))
    order = Window.partitionBy("product_id").orderBy("seq")
    return rows.select(
        "product_id", F.row_number().over(order).alias("version"), *PRODUCT_FIELDS,
        F.when(F.col("seq") != NO_START, F.col("seq")).alias("from_seq"),
        F.coalesce(F.lead("seq").over(order), "_gone").alias("to_seq"))


def _spelling_key(text: Column) -> Column:
    """What different spellings share: no spaces at the ends, and A-Z in lower case."""
    return F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unify_categories(products: DataFrame) -> DataFrame:
    """``products`` with ``new_category``: the spelling that most products of the category have, ties to the first in binary order."""
    keyed = products.withColumn("_key", _spelling_key(F.col("category")))
    spellings = keyed.groupBy("_key", F.trim("category").alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    common = spellings.groupBy("_key").agg(F.min_by("_text", F.struct(-F.col("_n"), F.col("_text"))).alias("new_category"))
    return keyed.join(common, "_key", "left").drop("_key")


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id`` of each customer entered again under an email, with ``kept_id``, the lowest id that has it.

    Emails are equal up to spaces at the ends and the case of A-Z; empty ones match nobody.
    """
    keyed = customers.select("customer_id", _spelling_key(F.col("email")).alias("_key")).where("_key <> ''")
    kept = keyed.groupBy("_key").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(kept, "_key").where("customer_id <> kept_id").select("customer_id", "kept_id")


def _existing_at(base_ids: DataFrame, deletes: DataFrame, id_col: str) -> DataFrame:
    """Per id: start seq and first delete after it (NULL: never deleted)."""
    first_delete = (deletes.join(base_ids, id_col, "inner").where(F.col("seq") > F.col("_start"))
                    .groupBy(id_col).agg(F.min("seq").alias("_gone")))
    return base_ids.join(first_delete, id_col, "left")


def apply_customer_edits(customers: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New customers table after a batch, and the quarantined edits with reasons.

    On top of the entry rules an insert or update is rejected when its email
    (exact text) belongs in the pre-batch table to another customer, or was
    set earlier in the batch by an accepted edit of another customer; a freed
    email therefore stays blocked for the rest of the batch.  Within one email
    the first eligible edit claims it; later edits of other customers lose.

    Updates of ids created earlier in the same batch depend on which inserts
    were accepted, so the claim step is repeated until the accepted inserts
    stop changing (normally after the second round).  Every round settles at
    least the next such edit in seq order, so it ends.  A round's decisions are
    written to the shared checkpoint folder, which keeps the plan's size constant.
    """
    checked = with_reasons(edits.where(F.col("op").isin("insert", "update")), customer_rules())
    deletes = edits.where(F.col("op") == "delete").select("seq", "customer_id")
    held = customers.select(F.col("email").alias("_email"), F.col("customer_id").alias("_holder"))
    clash = (checked.select("seq", "customer_id", "email").join(held, F.col("email") == F.col("_email"), "inner")
             .where(F.col("customer_id").isNull() | (F.col("customer_id") != F.col("_holder")))
             .select("seq").distinct().withColumn("_held_by_other", F.lit(True)))
    conflict = (checked.join(clash, "seq", "left")
                .withColumn("_held_by_other", F.coalesce("_held_by_other", F.lit(False))))
    base_ids = customers.select("customer_id", F.lit(NO_START).cast("bigint").alias("_start"))
    high_water = _high_water(customers, "customer_id")

    accepted_inserts = None
    previous = None
    while True:
        starts = base_ids if accepted_inserts is None else base_ids.unionByName(
            accepted_inserts.select("customer_id", F.col("seq").alias("_start")))
        alive = _existing_at(starts, deletes, "customer_id")
        with_life = conflict.join(alive, "customer_id", "left")
        exists = (F.col("_start").isNotNull() & (F.col("seq") > F.col("_start")) &
                  (F.col("_gone").isNull() | (F.col("seq") < F.col("_gone"))))
        eligible = F.col("valid") & ~F.col("_held_by_other") & ((F.col("op") == "insert") | exists)
        # A customer created in this batch is known by the insert's seq, in later updates too.
        created = F.when(F.col("op") == "insert", F.col("seq")).when(F.col("_start") != NO_START, F.col("_start"))
        who = F.coalesce(F.concat(F.lit("new:"), created.cast("string")), F.col("customer_id").cast("string"))
        cand = with_life.withColumn("_eligible", eligible).withColumn("_who", who)
        claims = (cand.where("_eligible").groupBy("email")
                  .agg(F.min_by("_who", "seq").alias("_claimer")))
        decided = cut_lineage(cand.join(claims, "email", "left").withColumn(
            "_accepted", F.coalesce(F.col("_eligible") & (F.col("_who") == F.col("_claimer")), F.lit(False))), "edits")
        ins = decided.where(F.col("_accepted") & (F.col("op") == "insert")).select("seq", *CUSTOMER_FIELDS)
        accepted_inserts = cut_lineage(assign_ids(ins, high_water, "customer_id"), "inserts")
        key = accepted_inserts.select("seq", "customer_id")
        if previous is not None and key.exceptAll(previous).isEmpty() and previous.exceptAll(key).isEmpty():
            break
        previous = key
    reason = (F.when(~F.col("valid"), F.col("reasons"))
              .when(F.col("_held_by_other"), F.array(F.lit("email belongs to another customer")))
              .when(F.col("_eligible"), F.array(F.lit("email already claimed in this batch")))
              .otherwise(F.array(F.lit("customer does not exist"))))
    rejected = (decided.where(~F.col("_accepted")).select("seq", "op", "customer_id", reason.alias("reasons"))
                .unionByName(edits.where(~F.col("op").isin("insert", "update", "delete") | F.col("op").isNull())
                             .select("seq", "op", "customer_id",
                                     F.array(F.lit("unknown operation")).alias("reasons"))))
    updates = decided.where(F.col("_accepted") & (F.col("op") == "update")).select(
        "seq", "op", "customer_id", *CUSTOMER_FIELDS)
    changes = updates.unionByName(edits.where(F.col("op") == "delete").select("seq", "op", "customer_id",
                                                                                *CUSTOMER_FIELDS))
    result = _apply(customers.select("customer_id", *CUSTOMER_FIELDS), accepted_inserts, changes,
                    "customer_id", CUSTOMER_FIELDS)
    return result.select("customer_id", *CUSTOMER_FIELDS), rejected


def double_submissions(sales: DataFrame, seconds: int = 60) -> DataFrame:
    """Sales equal to an earlier sale (smaller id) in product, customer,
    quantity, unit price and date, entered at most ``seconds`` after it.

    One window per equality key ordered by entry time: the smallest id among
    rows entered in the preceding ``seconds`` (ties included) tells whether
    an earlier-id twin exists.  No pairs are materialised.
    """
    key = ["product_id", "customer_id", "quantity", "unit_price", "sale_date"]
    micros = F.unix_micros("created_at")
    w = Window.partitionBy(*key).orderBy(micros).rangeBetween(-seconds * 1_000_000, 0)
    flagged = sales.select("sale_id", "product_id", "quantity", F.min("sale_id").over(w).alias("_first"))
    return flagged.where(F.col("_first") < F.col("sale_id")).drop("_first")


def reverse_sales(sales: DataFrame, products: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the sales named in ``ids`` and return their units to stock.

    Repeated or unknown ids change nothing.  Returns (remaining sales,
    products with restored stock, per-product restored units).
    """
    doomed = sales.join(ids.select("sale_id").distinct(), "sale_id", "left_semi")
    restored = doomed.groupBy("product_id").agg(F.sum("quantity").alias("restored_units"))
    gained = restored.join(products.select("product_id", "stock"), "product_id", "inner").select(
        "product_id", "restored_units", (F.col("stock") + F.col("restored_units")).alias("stock"))
    new_products = (products.join(restored, "product_id", "left")
                    .withColumn("stock", F.col("stock") + F.coalesce("restored_units", F.lit(0)))
                    .drop("restored_units"))
    remaining = sales.join(ids.select("sale_id").distinct(), "sale_id", "left_anti")
    return remaining, new_products, gained


def post_sales(sales: DataFrame, products: DataFrame, admitted: DataFrame, requests: DataFrame
               ) -> tuple[DataFrame, DataFrame]:
    """Append accepted sales (new ids above the high-water mark, in seq order)
    and reduce stock by the accepted units.  Returns (new sales rows, new products)."""
    acc = admitted.where("accepted")
    hw = _high_water(sales, "sale_id")
    start = acc.agg(F.min("seq").alias("_s0"))
    new_rows = (acc.join(requests.select("seq", "customer_id", "sale_date", "requested_at"), "seq", "inner")
                .crossJoin(F.broadcast(hw)).crossJoin(F.broadcast(start))
                .select((F.col("_hw") + F.col("seq") - F.col("_s0") + 1).alias("sale_id"), "product_id",
                        "customer_id", "quantity", "unit_price", "total_amount", "sale_date",
                        F.col("requested_at").alias("created_at")))
    used = acc.groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    new_products = (products.join(used, "product_id", "left")
                    .withColumn("stock", F.col("stock") - F.coalesce("_used", F.lit(0))).drop("_used"))
    return new_rows, new_products


def _as_changes(rows: DataFrame, op: str, id_col: str, fields: list[str]) -> DataFrame:
    ident = F.col(id_col) if id_col in rows.columns else F.lit(None).cast("bigint")
    return rows.select("seq", F.lit(op).alias("op"), ident.alias(id_col),
                       *[(F.col(f) if f in rows.columns else F.lit(None)).alias(f) for f in fields])


def insert_products(products: DataFrame, new: DataFrame) -> DataFrame:
    """Append valid new products (``seq`` plus the five editable columns) with
    fresh ids; duplicate names are allowed."""
    return apply_product_changes(products, _as_changes(new, "insert", "product_id", PRODUCT_FIELDS))[0]


def update_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the five editable columns by id, last valid change by ``seq``
    winning; an unknown id does nothing (not an upsert)."""
    return apply_product_changes(products, _as_changes(changes, "update", "product_id", PRODUCT_FIELDS))[0]


def delete_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Delete products by id; their sales are left untouched."""
    return products.join(ids.select("product_id").distinct(), "product_id", "left_anti")


def insert_customers(customers: DataFrame, new: DataFrame) -> DataFrame:
    """Append valid new customers; an email already held, or used by an
    earlier row of the same batch, is rejected (the first use wins)."""
    return apply_customer_edits(customers, _as_changes(new, "insert", "customer_id", CUSTOMER_FIELDS))[0]


def update_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the six editable columns by id; an email held by another customer is rejected."""
    return apply_customer_edits(customers, _as_changes(changes, "update", "customer_id", CUSTOMER_FIELDS))[0]


def delete_customers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Delete customers by id; their sales are left untouched."""
    return customers.join(ids.select("customer_id").distinct(), "customer_id", "left_anti")
