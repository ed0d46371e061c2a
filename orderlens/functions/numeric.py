"""Rounding, ratio and money helpers shared by every report.

Percentages of counts are computed with integer arithmetic so that "round half
away from zero to 2 decimals" is exact, whatever the size of the counts. Money
stays ``decimal`` until the last projection, where :func:`money` turns it into
a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num * 100 / den`` for non-negative counts, rounded half up, exactly.

    ``floor((2 * num * 100 * 10^d + den) / (2 * den)) / 10^d`` stays in long
    arithmetic, so there is no binary-fraction error at the rounding boundary.
    NULL when ``den`` is 0 or NULL.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scale = 10 ** digits
    x = n * (200 * scale) + d
    y = d * 2
    # x - pmod(x, y) is an exact multiple of y, so the decimal quotient is exact.
    q = ((x - F.pmod(x, y)).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("long")
    return F.when(d > 0, q / F.lit(float(scale)))


def rounded_quotient(num: Column, den: Column | str, digits: int = 2, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero once, exactly, as a double.

    ``num`` is a decimal with at most ``scale`` digits after the point, ``den``
    a positive whole number. NULL when either is NULL or ``den`` is 0.
    """
    whole = T.DecimalType(38, 0)
    units = (num * F.lit(10 ** scale).cast("decimal(11,0)")).cast(whole)
    d = _col(den).cast(whole)
    # floor((2 * |num| * 10^digits + den) / (2 * den)), with num in units of 10^-scale.
    y = (F.when(d > 0, d) * F.lit(2 * 10 ** scale).cast("decimal(11,0)")).cast(whole)
    x = (F.abs(units) * F.lit(2 * 10 ** digits).cast("decimal(11,0)")).cast(whole) + y / 2
    x = x.cast(whole)
    return F.signum(units) * ((x - x % y).cast(whole) / y).cast("double") / F.lit(float(10 ** digits))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as double; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP) to a double."""
    return F.round(_col(c), digits).cast("double")


def money(c: Column | str) -> Column:
    """Exact decimal amount to double for output."""
    return _col(c).cast("double")


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double (the output type of all amounts)."""
    cols = [
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
