"""Standard-normal helpers for the proportion tests.

Spark SQL has no ``erf``; the two-sided tail probability is evaluated with
``math.erfc`` inside an Arrow-batched pandas UDF, so it runs on executors next
to the one-row aggregates it serves.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 97.5% quantile of the standard normal, the half-width factor of a 95% interval.
Z_975 = NormalDist().inv_cdf(0.975)


def normal_quantile(level: float) -> float:
    """Two-sided critical value for a confidence ``level`` (0.95 -> 1.95996...)."""
    return NormalDist().inv_cdf(0.5 + level / 2)


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")


def two_sided_normal_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; NULL for NULL z."""
    return _two_sided_p(z)


def format_p_value(p: float | None, threshold: float = 0.001) -> str | None:
    """'< 0.001' below the threshold, else the shortest form with 6 significant digits."""
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return None
    if p < threshold:
        return f"< {threshold:g}"
    return f"{p:.6g}"


@F.pandas_udf(T.StringType())
def _p_text(p: pd.Series) -> pd.Series:
    return p.map(lambda v: format_p_value(None if pd.isna(v) else float(v)))


def p_value_text(p: Column) -> Column:
    """Column form of :func:`format_p_value`."""
    return _p_text(p)
