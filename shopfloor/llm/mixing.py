"""Mixing document sources to target shares of the total size.

Targets follow from the sources' weights and sizes.  Within a source, documents are put in the order of a hash key; a
running total of their sizes decides how many words the mix takes of each, so a source is cut exactly at its budget
and begins again from the first document when its budget is larger than the source.

The running total is computed in two levels: the key range of each source is cut into slices of similar row counts, the
slices' totals are summed first, and only rows of one slice are sorted together.  A source with most of all rows is
spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SLICE_ROWS = 50_000


def count_words(text: str | Column) -> Column:
    """Runs without white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``target`` for each row of ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and split ``share`` times the total size by them.
    No target is above ``most`` times its source's size; what is left over goes to the others by weight.  Sources fill
    up in the order of limit per unit of weight, so the level at which the rest share evenly comes from running sums.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))).withColumn(
        "weight", turn.cast("double")).withColumn("limit", F.col("source_size") * F.lit(float(most))).withColumn(
        "ratio", F.col("limit") / F.col("weight"))
    summed = ranked.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share))).withColumn(
        "full", F.coalesce(F.sum("limit").over(before), F.lit(0.0))).withColumn(
        "open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = (F.col("budget") - F.col("full")) / F.col("open")  # if this source and those after it share evenly
    first = F.min(F.when(level <= F.col("ratio"), F.struct("ratio", "place", level.alias("level")))).over(everything)
    return summed.withColumn("level", first["level"]).select(
        "source", "source_size", F.when(F.col("level").isNull() | (F.col("limit") <= F.col("level") * F.col("weight")),
                                        F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                doc_id: str = "doc_id", source: str = "source", size: str = "size", seed: int = 17,
                slice_rows: int = SLICE_ROWS, keep: list[str] | None = None) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has an id, a source and a size.  Returns these columns (as ``doc_id``, ``source``, ``size``) and ``source_size``, ``target``, ``taken``,
    then the columns in ``keep``, less those named like a result.
    ``taken`` counts repeats: a budget of 1.3 times the source takes every document once and some twice, the last of
    them in part.  The taken sizes of a source sum to its target, rounded to a whole number.  The order depends on ids
    and sizes, then on the kept columns, so reruns agree; rows equal in all of them are interchangeable.  Null sizes count as 0, a null source is a
    source of its own, and rows without an id take part.  An empty table gives an empty result.
    """
    keep = [c for c in keep or [] if c not in ("doc_id", "source", "size", "source_size", "target", "taken")]
    held = [F.struct(*keep).alias("held")] if keep else []
    hashed = [c for c in keep if "map<" not in docs.schema[c].dataType.simpleString()]  # maps have no hash
    ties = [F.xxhash64(*(F.col("held")[c] for c in hashed))] if hashed else []
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"), *held)
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size"))
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(by_source.select("source", "source_size"), weights, share, most)
    plan = targets.join(by_source.select(F.col("source").alias("other"), "rows"), F.col("source").eqNullSafe(F.col("other"))).drop("other")
    slices = F.ceil(F.col("rows") / slice_rows)
    unit = (F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53)))
    placed = rows.join(plan.withColumnRenamed("source", "other").withColumn("slices", slices),
                       F.col("source").eqNullSafe(F.col("other"))).drop("other").withColumn(
        "slice", F.floor(unit * F.col("slices")).cast("int"))
    totals = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    offsets = totals.select(
        F.col("source").alias("s"), F.col("slice").alias("n"),
        (F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")).alias("offset"))
    order = Window.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("key", 11), "key", "doc_id", "size", *ties).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("within", F.sum("size").over(order) - F.col("size")).join(
        offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("within")
    return running.select("doc_id", "source", "size", "source_size", "target",
                          (epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("bigint").alias("taken"),
                          *(F.col("held")[c].alias(c) for c in keep))


def take_mix(docs: DataFrame, taken: str = "taken", size: str = "size", text: str = "text") -> DataFrame:
    """The mix itself: each document once for every full time it is taken, and its first words for the rest.

    Rows of which nothing is taken go.  A column ``copy`` numbers the repeats from 1.  ``n_chars``, if there is such a
    column, is counted again.
    """
    full = F.when(F.col(size) > 0, F.floor(F.col(taken) / F.col(size))).otherwise(0)
    part = F.when(F.col(size) > 0, F.col(taken) % F.col(size)).otherwise(0)
    copies = (full + (part > 0).cast("int")).cast("int")
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = (~F.col(text).rlike(r"^[^\x20\x09-\x0D]")).cast("int")  # white space before the first word is a piece
    first_words = F.rtrim(F.array_join(F.slice(pieces, F.lit(1), (part + lead).cast("int")), ""), F.lit(" \t\n\v\f\r"))
    rows = docs.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    mixed = rows.withColumn(text, F.when(F.col("copy") > full, first_words).otherwise(F.col(text)))
    return mixed.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed
