"""Student-t quantiles for integer degrees of freedom, without SciPy.

The two-sided probability A(t | v) = P(|T| <= t) has a finite series in
theta = atan(t / sqrt(v)) (Abramowitz and Stegun 26.7.3 for odd v, 26.7.4
for even v); the quantile is found by bisection.  ``t_quantile_col`` applies
it as an Arrow-batched pandas UDF, one value per forecast group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def t_two_sided(t: float, dof: int) -> float:
    """P(|T| <= t) for Student's t with ``dof`` >= 1 degrees of freedom."""
    theta = math.atan(t / math.sqrt(dof))
    s, c2 = math.sin(theta), math.cos(theta) ** 2
    if dof % 2 == 1:
        if dof == 1:
            return 2 * theta / math.pi
        term, total = math.cos(theta), math.cos(theta)
        for k in range(3, dof - 1, 2):
            term *= c2 * (k - 1) / k
            total += term
        return 2 / math.pi * (theta + s * total)
    term, total = 1.0, 1.0
    for k in range(2, dof - 1, 2):
        term *= c2 * (k - 1) / k
        total += term
    return s * total


def t_quantile(p: float, dof: int) -> float:
    """The ``p`` quantile (p > 0.5) of Student's t by bisection on the series."""
    target = 2 * p - 1
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, dof) < target:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_two_sided(mid, dof) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13:
            break
    return (lo + hi) / 2


@pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, dof: pd.Series) -> pd.Series:
    out = np.full(len(p), np.nan)
    for i, (pi, di) in enumerate(zip(p, dof)):
        if pd.notna(pi) and pd.notna(di) and di >= 1:
            out[i] = t_quantile(float(pi), int(di))
    return pd.Series(out)


def t_quantile_col(p: Column, dof: Column) -> Column:
    """Column of Student-t quantiles; NULL when ``dof`` < 1."""
    return _t_quantile_udf(p.cast("double"), dof.cast("bigint"))
