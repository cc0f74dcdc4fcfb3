"""Equal-width histograms computed on the cluster.

Bins run from the minimum to the maximum value in ``bins`` equal steps; the
maximum lands in the last bin and a constant column puts everything in bin 1.
Only the per-metric bounds (one row per metric) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value: str, bins, count_name: str = "count",
                          group: str | None = None) -> DataFrame:
    """Histogram of ``value`` per optional ``group`` column.

    ``bins`` is a count, or with ``group`` a dict from group value to count.
    Returns ``[group,] bin, lower, upper, <count_name>`` for non-empty bins.
    """
    keys = [group] if group else []
    v = F.col(value).cast("double")
    data = df.where(F.col(value).isNotNull()).select(*keys, v.alias("_v"))
    bounds = data.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    if isinstance(bins, dict):
        nb = None
        for key, count in bins.items():
            cond = F.col(group) == F.lit(key)
            nb = F.when(cond, F.lit(count)) if nb is None else nb.when(cond, F.lit(count))
        bounds = bounds.withColumn("_b", nb)
    else:
        bounds = bounds.withColumn("_b", F.lit(bins))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_b").cast("double"))
    joined = data.join(F.broadcast(bounds) if isinstance(bins, dict) else bounds, keys, "inner") if keys else data.crossJoin(F.broadcast(bounds))
    raw = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1
    bin_no = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw, F.col("_b"))).cast("int")
    counted = (joined.select(*keys, bin_no.alias("bin"), "_lo", "_w")
               .groupBy(*keys, "bin", "_lo", "_w").agg(F.count(F.lit(1)).alias(count_name)))
    lower = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    return counted.select(*keys, "bin", lower.alias("lower"), (lower + F.col("_w")).alias("upper"),
                          count_name)
