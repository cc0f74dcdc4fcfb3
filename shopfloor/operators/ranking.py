"""Exact global ranks without a single-partition window.

A window ordered over all rows sends every row to one task.  Instead rows are
range-partitioned on (group, metric, value, id), sorted inside each
partition and numbered there; a per-partition count table (one row per
partition and metric, so its size is bounded by the partition count, not by
the data) gives each partition its starting offset.  Because range bounds are
sampled, the numbered frame is checkpointed before it is read twice.

Including the id in the sort key spreads heavily tied values over many
partitions, so a value shared by a third of all rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import cut_lineage

from pyspark.sql.types import DecimalType, IntegralType


def _exact_key(df: DataFrame, metric: str):
    """An exactly ordered ``bigint`` key for one integral or decimal metric:
    integers as they are, decimals as their unscaled value (cents for money).
    Long keys keep the sort and the tie grouping on Spark's fast path."""
    dtype = df.schema[metric].dataType
    if isinstance(dtype, DecimalType):
        return (F.col(metric) * F.lit(10 ** dtype.scale)).cast("bigint")
    return F.col(metric).cast("bigint")


def metric_positions(df: DataFrame, id_col: str, metrics: list[str], group_cols: list[str] = (),
                     partitions: int | None = None, ties: bool = True) -> DataFrame:
    """Long frame ``group..., id, metric, value, k, min_rank``.

    ``k`` is the 1-based position of the row when rows of the same group are
    ordered by (value, id); ``min_rank`` is the smallest ``k`` among rows of the
    group with an equal value (ties share it; NULL unless ``ties``).  Values are compared exactly:
    integers and decimals become their unscaled ``bigint`` (ANSI mode raises
    rather than wrap on overflow); other types fall back to double.
    """
    group_cols = list(group_cols)
    exact = all(isinstance(df.schema[m].dataType, (DecimalType, IntegralType)) for m in metrics)
    keys = [_exact_key(df, m) if exact else F.col(m).cast("double") for m in metrics]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), key.alias("value")) for m, key in zip(metrics, keys)])
    long = (df.select(*group_cols, id_col, F.inline(pairs)))
    order = [*group_cols, "metric", "value", id_col]
    ranged = long.repartitionByRange(partitions, *order) if partitions else long.repartitionByRange(*order)
    numbered = (ranged.sortWithinPartitions(*order)
                .select("*", F.spark_partition_id().alias("_pid"),
                        F.monotonically_increasing_id().alias("_mid")))
    numbered = cut_lineage(numbered, "ranked")
    segment = [*group_cols, "metric"]
    counts = numbered.groupBy("_pid", *segment).agg(F.count(F.lit(1)).alias("_cnt"),
                                                   F.min("_mid").alias("_first"))
    before = Window.partitionBy(*segment).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *segment, "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    positioned = (numbered.join(F.broadcast(offsets), ["_pid", *segment], "inner")
                  .select(*group_cols, id_col, "metric", "value",
                          (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("k")))
    if not ties:
        return positioned.withColumn("min_rank", F.lit(None).cast("bigint"))
    tied = positioned.groupBy(*segment, "value").agg(F.min("k").alias("min_rank"))
    return positioned.join(tied, [*segment, "value"], "inner")


def _steps(key):
    """A coarse ``bigint`` that grows with ``key``: about 64 steps for each doubling."""
    size = F.abs(key.cast("double")) + 1
    return F.floor(F.log2(size) * 64) * F.when(key < 0, -1).otherwise(1)


def _cells_at(rows: DataFrame, segment: list[str], cell: list[str], wanted: DataFrame) -> DataFrame:
    """The cells that hold the ``wanted`` positions ``(segment..., part, k)``, with ``k`` counted from the cell's start.

    Cells are stretches of the order of rows; only their counts are shuffled."""
    counts = rows.groupBy(*segment, *cell).agg(F.count(F.lit(1)).alias("_in"))
    upto = F.sum("_in").over(Window.partitionBy(*segment).orderBy(*cell).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumn("_end", upto).join(F.broadcast(wanted), segment)
    inside = (F.col("k") <= F.col("_end")) & (F.col("k") > F.col("_end") - F.col("_in"))
    return placed.where(inside).select(*segment, *cell, "part", (F.col("k") - F.col("_end") + F.col("_in")).alias("k"))


def add_fifths(df: DataFrame, id_col: str, metrics: list[str], group_cols: list[str], count: str) -> DataFrame:
    """``df`` with ``<metric>_fifth``, 1 to 5, by position k of n in the order of (value, id): ceil(5 (k - 1) / (n - 1)), at least 1.

    Only the four last rows of the lower fifths are looked for, by counting ever smaller stretches of the order, so the
    rows themselves are neither sorted nor shuffled.  ``count`` names the column with n, which is 5 or more.  ``df`` is read
    several times, and has to be stored.  Nulls come first.
    """
    keys = {m: F.coalesce(_exact_key(df, m), F.lit(-2**62)) for m in metrics}
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), key.alias("value")) for m, key in keys.items()])
    long = df.select(*group_cols, F.col(id_col).alias("id"), F.inline(pairs)).withColumn("step", _steps(F.col("value"))).withColumn("ids", F.shiftright("id", 10))
    segment = [*group_cols, "metric"]
    sizes = df.groupBy(*group_cols).agg(F.first(count).alias("n"))
    wanted = sizes.select(*group_cols, "n", F.explode(F.array(*map(F.lit, metrics))).alias("metric")).select(
        *segment, "n", F.explode(F.array(*map(F.lit, range(1, 5)))).alias("part")).select(*segment, "part", (F.floor(F.col("part") * (F.col("n") - 1) / 5) + 1).alias("k"))
    for cell in (["step"], ["value"], ["ids"]):
        found = cut_lineage(_cells_at(long, segment, cell, wanted), "fifths")
        long = long.join(F.broadcast(found.select(*segment, *cell).distinct()), [*segment, *cell], "left_semi")
        segment, wanted = [*segment, *cell], found
    last = _cells_at(long, segment, ["id"], wanted)
    ends = last.groupBy(*group_cols).agg(*[F.max(F.when((F.col("metric") == m) & (F.col("part") == i), F.struct("value", "id"))).alias(f"_{m}_{i}") for m in metrics for i in range(1, 5)])
    after = {m: sum((F.struct(keys[m].alias("value"), F.col(id_col).alias("id")) > F.col(f"_{m}_{i}")).cast("int") for i in range(1, 5)) for m in metrics}
    return df.join(F.broadcast(ends), group_cols).select(*df.columns, *[(after[m] + 1).alias(f"{m}_fifth") for m in metrics])


def decode_key(key, dtype):
    """Invert ``_exact_key``: the metric value back in its own type."""
    if isinstance(dtype, DecimalType):
        return (key.cast(f"decimal(38,{dtype.scale})") / F.lit(10 ** dtype.scale)).cast(dtype)
    return key.cast(dtype)


def wide_positions(positions: DataFrame, id_col: str, metrics: list[str],
                   group_cols: list[str] = (), values: dict | None = None) -> DataFrame:
    """One row per (group, id) with ``<metric>_k`` and ``<metric>_rank`` columns.

    With ``values`` (metric name to its original type) the metric values are
    decoded from the exact keys too, so callers need not join the input back.
    """
    aggs = []
    for m in metrics:
        is_m = F.col("metric") == m
        aggs.append(F.max(F.when(is_m, F.col("k"))).alias(f"{m}_k"))
        aggs.append(F.max(F.when(is_m, F.col("min_rank"))).alias(f"{m}_rank"))
        if values:
            aggs.append(decode_key(F.max(F.when(is_m, F.col("value"))), values[m]).alias(m))
    return positions.groupBy(*group_cols, id_col).agg(*aggs)
