"""Bounded samples of rows for fitting models, the same rows on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from training: the checksum of its id falls on the held-out fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def hash_sample(docs: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their key; all rows if there are no more."""
    total = docs.count()
    if total <= rows:
        return docs
    bound = int((rows / total) * 2**31)
    return docs.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(2**31)) < bound)


def even_sample(rows: DataFrame, most: int, label: str, group: str, key: str) -> tuple[DataFrame, dict[tuple, int]]:
    """About ``most`` rows of each label, chosen by a hash of their key, and the number of all rows by (label, group).

    Groups take equal parts; one with fewer rows is taken whole, and the others share what it leaves.
    """
    sizes = {(r[label], r[group]): r.n for r in rows.groupBy(label, group).agg(F.count("*").alias("n")).collect()}
    bounds = []
    for value in {k[0] for k in sizes}:
        own = sorted((n, g) for (v, g), n in sizes.items() if v == value)
        left = most
        for i, (n, g) in enumerate(own):
            part = min(n, left / (len(own) - i))
            left -= part
            bounds.append((value, g, int(part / n * 2**31)))
    kinds = f"_label {rows.schema[label].dataType.simpleString()}, _group {rows.schema[group].dataType.simpleString()}, _bound bigint"
    limits = F.broadcast(rows.sparkSession.createDataFrame(bounds, kinds))
    return rows.join(limits, (F.col(label) == F.col("_label")) & (F.col(group) == F.col("_group"))).where(
        F.pmod(F.xxhash64(F.lit(7), key), F.lit(2**31)) < F.col("_bound")).select(*rows.columns), sizes
